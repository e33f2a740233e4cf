"""Mixing sources to target weights by pivotal dependent rounding, with built-in functions only.

A source's target asks for a fractional number of copies of each of its documents. Two documents at a time trade
their fractions at random until one of them is whole (Deville and Tillé, 1998). A trade keeps their joint number of
words, and in expectation each one's own. Trades take place in small groups of documents of similar size, whose
leftovers meet on the next level of a tree.

One leftover per size band reaches a source's root. These are rounded from the longest down, and the shorter ones make
up for the longer. Only there does the target go before a document's fair chance. A source thus misses its target by
at most half its longest document, and usually by less than a short one.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    floor,
    get,
    greatest,
    inline,
    lit,
    log2,
    map_from_arrays,
    pmod,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from salesmart.functions.draws import KeyedRandom
from salesmart.llm.expressions import sanitized_text, word_count
from salesmart.llm.rows import repeat_rows, row_key
from salesmart.operators.joins import lookup_join
from salesmart.operators.ranking import with_running_totals, with_position
from salesmart.session import materialize

# With bands this narrow, the leftovers of the shorter ones together outweigh any single leftover.
_BANDS_PER_DOUBLING = 3


@dataclass(frozen=True)
class MixConfig:
    """What to take from each source.

    `weights` are given by source, and then any other source weighs nothing. Or they are a sequence that is dealt
    out again and again to the sources in code-point order, null last. The mix has `volume` times the corpus's
    words. No source is repeated more than `max_copies` times; what it lacks is shared among the others by weight.
    `fan_in` is how many documents meet in a node of the rounding tree.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_copies: int = 3
    seed: int = 42
    fan_in: int = 64

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(weights) < 0
            or self.volume < 0
            or self.max_copies < 1
            or self.fan_in < 2
        ):
            raise ValueError(f"Not a usable mix: {self}")


def plan_mix(docs: DataFrame, mix: MixConfig) -> DataFrame:
    """For each row: `doc_id`, `source`, its `size` in words, `source_size`, the source's `target`, and its `copies`.

    Null is a source like any other. A null or empty text has no words, and is rounded by a draw of its own. Repeated
    rows are rounded together, and null ids are allowed. Draws are hashes of the row, so reruns agree however the
    work is split. An empty table gives no rows. No text is shuffled, however long, and other columns are ignored.
    """
    rows = _document_sizes(docs.select("doc_id", "text", "source"))
    planned = rows.select("key").join(materialize(_plan_copies(rows, mix)), "key")
    return planned.select(
        col("key.id").alias("doc_id"),
        "origin.source",
        "size",
        "source_size",
        "target",
        "copies",
    )


def mix_sources(docs: DataFrame, mix: MixConfig) -> DataFrame:
    """The mixed corpus: each row of `docs`, with all its columns, as many times as `plan_mix` says."""
    return repeat_rows(
        docs,
        materialize(
            _plan_copies(_document_sizes(docs), mix)
            .filter("copies > 0")
            .select("key", "copies")
        ),
    )


def _document_sizes(docs: DataFrame) -> DataFrame:
    """The rows without their texts. The source is wrapped in a struct, so that null joins like any value."""
    lot = xxhash64("doc_id", "text").alias("lot")
    size = word_count(sanitized_text()).alias("size")
    origin = struct(col("source").cast("string").alias("source")).alias("origin")
    return materialize(docs.select(row_key(docs), lot, origin, size))


def _plan_copies(rows: DataFrame, mix: MixConfig) -> DataFrame:
    """The number of `copies` for each distinct row."""
    units = materialize(rows.groupBy(*rows.columns).agg(count("*").alias("repeats")))
    sources = units.groupBy("origin").agg(
        expr("sum(size * repeats) AS source_size"), expr("count(*) AS units")
    )
    targets = materialize(_with_targets(_with_weights(materialize(sources), mix), mix))

    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    leaves = lookup_join(units, targets, "origin", "inner", spread_by="lot").select(
        "origin",
        pmod("lot", ceil(col("units") / mix.fan_in)).alias("node"),
        "lot",
        (col("size") * col("repeats")).cast("double").alias("words"),
        (rate - floor(rate)).alias("chance"),
        struct(
            "key", "size", "source_size", "target", floor(rate).alias("certain")
        ).alias("unit"),
    )
    rounded = _round_hierarchically(
        leaves, targets.agg(F.max("units")).first()[0] or 0, mix
    )
    return rounded.select(
        "origin",
        "unit.*",
        (col("unit.certain") + col("extra").cast("long")).alias("copies"),
    )


def _with_weights(sources: DataFrame, mix: MixConfig) -> DataFrame:
    source = col("origin.source")
    if isinstance(mix.weights, Mapping):
        named = {
            name: float(weight)
            for name, weight in mix.weights.items()
            if name is not None
        }
        by_name = map_from_arrays(
            lit(list(named)).cast("array<string>"), lit(list(named.values()))
        )
        weight = when(source.isNull(), float(mix.weights.get(None, 0))).otherwise(
            try_element_at(by_name, source)
        )
        return sources.withColumn("weight", coalesce(weight, lit(0.0)))
    turn = ((col("position") - 1) % len(mix.weights)).cast("int")
    weight = get(lit([float(weight) for weight in mix.weights]), turn)
    return (
        with_position(sources, source.asc_nulls_last())
        .withColumn("weight", weight)
        .drop("position")
    )


def _with_targets(sources: DataFrame, mix: MixConfig) -> DataFrame:
    """Share the words by weight, in one sweep over the sources in the order in which they reach their ceilings.

    With all earlier sources at their ceilings, the rest get some number of words per unit of weight. That level
    rises as long as sources do reach their ceilings and falls from there on, so its peak is the true one.
    """
    sources = sources.withColumn("ceiling", col("source_size") * mix.max_copies)
    sums = {
        "size": col("source_size"),
        "ceilings": col("ceiling"),
        "weights": col("weight"),
    }
    swept = materialize(
        with_running_totals(
            sources, [try_divide("ceiling", "weight").asc_nulls_last(), "origin"], sums
        )
    )
    words_left = col("total_size") * mix.volume - (col("ceilings") - col("ceiling"))
    weight_left = col("total_weights") - col("weights") + col("weight")
    level = (
        swept.filter("weight > 0").agg(F.max(words_left / weight_left)).first()[0]
        or 0.0
    )
    return swept.select(
        "origin",
        "source_size",
        "units",
        F.least("ceiling", col("weight") * level).alias("target"),
    )


def _round_hierarchically(
    leaves: DataFrame, most_units: int, mix: MixConfig
) -> DataFrame:
    """Turn each `chance` into the verdict `extra`. Every level has `fan_in` times fewer nodes than the one below."""
    draws = KeyedRandom(mix.seed, "lot")
    can_trade = expr("words > 0 AND chance > 0 AND chance < 1")
    levels = [leaves]
    while mix.fan_in ** (len(levels) - 1) < most_units:
        traders = (
            levels[-1]
            .filter(can_trade)
            .withColumn("draw", draws.uniform(f"trade {len(levels)}"))
        )
        traded = _round_within_nodes(traders).withColumn(
            "node", expr(f"node DIV {mix.fan_in}")
        )
        levels.append(materialize(traded))
    levels = [level.withColumn("draw", draws.uniform("leftover")) for level in levels]
    settled = [
        level.filter(~can_trade).selectExpr("origin", "unit", "draw < chance AS extra")
        for level in levels
    ]
    return reduce(
        DataFrame.unionByName, settled, _round_at_roots(levels[-1].filter(can_trade))
    )


def _round_at_roots(leftovers: DataFrame) -> DataFrame:
    """Settle each source's leftovers, of which it has one per size band, longest first."""
    member = struct("words", "lot", "draw", "chance", "unit")
    roots = leftovers.groupBy("origin").agg(
        sort_array(collect_list(member), asc=False).alias("members")
    )
    mass = aggregate(
        "members", lit(0.0), lambda total, one: total + one["words"] * one["chance"]
    )
    room = aggregate("members", lit(0.0), lambda total, one: total + one["words"])
    opening = _rounding_state(mass, lit(0.0), room, array().cast("array<boolean>"))
    extras = aggregate("members", opening, _round_residual)["extras"]
    return roots.select(
        "origin",
        inline(arrays_zip(col("members.unit").alias("unit"), extras.alias("extra"))),
    )


def _round_residual(account: Column, member: Column) -> Column:
    """Round a leftover at random, with its share of the debt, unless the shorter ones can make up for only one way."""
    words = member["words"]
    room = account["room"] - member["words"]
    excess, lack = (
        greatest(miss, lit(0.0))
        for miss in (words - account["wanted"], account["wanted"] - room)
    )
    at_random = member["draw"] < member["chance"] + try_divide(
        account["debt"], account["room"]
    )
    extra = when(excess == lack, at_random).otherwise(excess < lack)
    taken = when(extra, words).otherwise(0.0)
    debt = account["debt"] + words * member["chance"] - taken
    return _rounding_state(
        account["wanted"] - taken, debt, room, array_append(account["extras"], extra)
    )


def _rounding_state(
    wanted: Column, debt: Column, room: Column, extras: Column
) -> Column:
    """In words: what is still to be taken, what the settled leftovers took too little, and what the open ones hold."""
    return struct(
        wanted.alias("wanted"),
        debt.alias("debt"),
        room.alias("room"),
        extras.alias("extras"),
    )


def _round_within_nodes(traders: DataFrame) -> DataFrame:
    """Leave at most one fractional `chance` in each size band of each node."""
    member = struct("lot", "draw", "words", "chance", "unit")
    band = floor(log2("words") * _BANDS_PER_DOUBLING).alias("band")
    nodes = traders.groupBy("origin", "node", band).agg(
        sort_array(collect_list(member)).alias("members")
    )
    seated = transform("members", lambda one, seat: one.withField("seat", seat))
    first = col("members")[0]
    opening = _pivot_state(
        lit(0), first["words"], first["chance"], array().cast("array<int>")
    )
    nodes = nodes.withColumn(
        "last", aggregate(F.slice(seated, 2, F.size("members")), opening, _pivotal_step)
    )

    def outcome(one: Column, seat: Column) -> Column:
        whole = array_contains("last.winners", seat).cast("double")
        return one.withField(
            "chance",
            when(seat == col("last.seat"), col("last.chance")).otherwise(whole),
        )

    return nodes.select("origin", "node", inline(transform("members", outcome))).drop(
        "draw"
    )


def _pivotal_step(holder: Column, comer: Column) -> Column:
    """One of the two takes as much of their joint mass as it can hold. Whichever is left fractional holds on.

    The odds are those that leave the holder's expected mass as it was.
    """
    held = holder["words"] * holder["chance"]
    mass = held + comer["words"] * comer["chance"]
    most = F.least(mass, holder["words"])
    least = greatest(mass - comer["words"], lit(0.0))

    def favouring(taker: Column, giver: Column) -> Column:
        rest = F.least((mass - taker["words"]) / giver["words"], lit(1.0))
        filled = _pivot_state(
            giver["seat"],
            giver["words"],
            rest,
            array_append(holder["winners"], taker["seat"]),
        )
        emptied = _pivot_state(
            taker["seat"], taker["words"], mass / taker["words"], holder["winners"]
        )
        return when(mass >= taker["words"], filled).otherwise(emptied)

    holder_takes = comer["draw"] * (most - least) < held - least
    return when(holder_takes, favouring(holder, comer)).otherwise(
        favouring(comer, holder)
    )


def _pivot_state(
    seat: Column, words: Column, chance: Column, winners: Column
) -> Column:
    """The member of a node whose chance is still open, and the seats of those that have won their extra copy."""
    return struct(
        seat.alias("seat"),
        words.alias("words"),
        chance.alias("chance"),
        winners.alias("winners"),
    )
