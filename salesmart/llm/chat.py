"""Deduplicate cumulative conversation snapshots and render the remaining conversations as training text.

Chat logs often store the full history with every reply, which would overrepresent the opening turns in training.
Each turn gets a rolling hash of the conversation up to that turn. A conversation whose final hash matches a prefix
hash of a longer conversation is a snapshot of it, and is removed with an anti-join.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    isnull,
    length,
    lit,
    md5,
    posexplode,
    replace,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from salesmart.operators.joins import lookup_join
from salesmart.operators.ranking import with_running_totals
from salesmart.session import materialize

# The conversation id is wrapped in the `owner` struct to make joins null-safe.
_PART_KEY = ("owner", "part")
_HASH_HALVES = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `header` (with the role substituted), text and `footer`. Defaults to ChatML.

    A model is trained on the texts and footers of `trained_roles`. A conversation with more than `turns_per_part`
    turns is split across several rows to limit row size.
    """

    header: str = "<|im_start|>{role}\n"
    footer: str = "<|im_end|>\n"
    trained_roles: Sequence[str] = ("assistant",)
    missing_role: str = "unknown"
    turns_per_part: int = 1000


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render the `maximal_conversations` as `conv_id`, zero-based `part`, `n_turns`, `text` and `loss_spans`.

    Each span holds the `start` and `end` code point offsets of text to train on. Null text is rendered as empty.
    Text is not escaped, so use the spans rather than searching for the template's markers.
    """

    def render_turn(turn: Column) -> Column:
        role = coalesce(turn["role"], lit(template.missing_role))
        return struct(
            replace(lit(template.header), lit("{role}"), role).alias("header"),
            concat(coalesce(turn["text"], lit("")), lit(template.footer)).alias("body"),
            role.isin(*template.trained_roles).alias("trained"),
        )

    parts = maximal_conversations(turns, template.turns_per_part).withColumn(
        "turns", transform("turns", render_turn)
    )
    return parts.select(
        "conv_id",
        "part",
        size("turns").alias("n_turns"),
        array_join(
            transform("turns", lambda turn: concat(turn["header"], turn["body"])), ""
        ).alias("text"),
        _loss_spans(col("turns")).alias("loss_spans"),
    )


def maximal_conversations(
    turns: DataFrame, turns_per_part: int = ChatTemplate.turns_per_part
) -> DataFrame:
    """Return the conversations that are not a prefix of a longer one.

    The input has `conv_id`, `turn`, `role` and `text`; other columns are ignored. The output has `conv_id`,
    zero-based `part`, and a `turns` array of `role` and `text`. Empty input gives empty output.

    Conversations are compared by role and full text, not by turn number, and the lowest id is kept among duplicates.
    Duplicate rows count once. Null turn numbers sort last, and ties are broken by content hash. Otherwise null is
    treated as a regular value, including as an id. Text is shuffled only once.
    """
    message = struct(
        *(col(name).cast("string").alias(name) for name in ("role", "text"))
    )
    rank = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        unhex(md5(to_json(message))).alias("content"),
    )
    keyed_turns = turns.select(
        struct("conv_id").alias("owner"), rank.alias("rank"), message.alias("wording")
    )
    parts = _with_parts(keyed_turns, turns_per_part).groupBy(*_PART_KEY)

    content_hashes = materialize(
        parts.agg(sort_array(collect_set("rank"))["content"].alias("contents"))
    )
    part_turns = parts.agg(
        sort_array(collect_set(struct("rank", "wording")))["wording"].alias("turns")
    )
    deduplicated_df = part_turns.join(
        _maximal_parts(content_hashes, turns_per_part), list(_PART_KEY)
    )
    return deduplicated_df.select("owner.conv_id", "part", "turns")


def _with_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add a `part` column. Only conversations longer than `turns_per_part` need their turns numbered."""
    long_conversations = materialize(
        turns.groupBy("owner").count().filter(col("count") > turns_per_part)
    )
    turn_keys = materialize(
        turns.join(long_conversations, "owner", "semi")
        .select("owner", "rank")
        .distinct()
    )
    numbered = with_running_totals(
        turn_keys, ["rank"], {"position": lit(1)}, per=["owner"]
    )
    part_lookup = numbered.selectExpr(
        "owner", "rank", f"(position - 1) DIV {turns_per_part} AS part"
    ).filter("part > 0")
    return lookup_join(turns, materialize(part_lookup), ["owner", "rank"]).fillna(
        {"part": 0}
    )


def _maximal_parts(content_hashes: DataFrame, turns_per_part: int) -> DataFrame:
    """Return the part keys of the maximal conversations.

    The rolling hash has two halves, each a running sum of position-dependent turn hashes.
    """
    exploded = content_hashes.select(
        *_PART_KEY, posexplode("contents").alias("seat", "content")
    )
    hashes = {
        half: xxhash64(lit(half), "part", "seat", "content").cast("decimal(20, 0)")
        for half in _HASH_HALVES
    }
    hashed = exploded.withColumns(hashes).drop("content")
    sums = [F.sum(half).alias(half) for half in _HASH_HALVES]

    full_parts = (
        hashed.groupBy(*_PART_KEY)
        .agg(*sums, count("*").alias("size"))
        .filter(col("size") == turns_per_part)
    )
    offset_columns = {f"earlier_{half}": col(half) for half in _HASH_HALVES}
    running_totals = with_running_totals(
        materialize(full_parts), ["part"], offset_columns, per=["owner"]
    )
    part_offsets = materialize(
        running_totals.selectExpr("owner", "part + 1 AS part", *offset_columns)
    )
    window = (
        Window.partitionBy(*_PART_KEY)
        .orderBy("seat")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = [
        zeroifnull(F.sum(half).over(window)) + zeroifnull(f"earlier_{half}")
        for half in _HASH_HALVES
    ]
    prefix_hashes = (
        lookup_join(hashed, part_offsets, _PART_KEY)
        .select(*prefix_sums)
        .toDF(*_HASH_HALVES)
        .distinct()
    )

    conversation_hashes = hashed.groupBy("owner").agg(
        *sums, F.max("part").alias("last_part")
    )
    deduplicated = conversation_hashes.groupBy(*_HASH_HALVES).agg(
        F.min(struct("owner", "last_part")).alias("first")
    )
    maximal = deduplicated.join(prefix_hashes, list(_HASH_HALVES), "anti")
    return maximal.selectExpr(
        "first.owner", "explode(sequence(0L, first.last_part)) AS part"
    )


def _loss_spans(turns: Column) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(turn["header"])
        end = start + length(turn["body"])
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["trained"], extended_spans).otherwise(acc["spans"])
        return struct(end.alias("length"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    return aggregate(
        turns, struct(lit(0).alias("length"), empty_spans.alias("spans")), add_turn
    )["spans"]
