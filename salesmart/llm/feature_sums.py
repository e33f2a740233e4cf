"""Count corpus features and sum lookup values over each text's features, without exploding to one row per feature.

Joining every byte or word to a model would shuffle many times the corpus size, and models get too large to broadcast.
Instead, texts are grouped into blocks, and each block joins only its distinct features to the lookup table. Even the
most frequent feature then costs just one row per block, which avoids join key skew.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, octet_length
from pyspark.sql.types import StructType

from salesmart.llm.rows import one_group_per_task, row_key
from salesmart.llm.texts import iter_text_batches
from salesmart.operators.joins import lookup_join
from salesmart.session import materialize

# Approximate per-row overhead in a block, excluding the text.
_BYTES_PER_ROW = 16


@dataclass(frozen=True)
class Feature:
    """A feature definition: column `name`, SQL `type`, and a function that extracts a non-empty list per text.

    Feature lists are many times larger than the texts, so extraction runs in batches of `bytes_at_once` text bytes.
    """

    name: str
    type: str
    extract: Callable[[pa.Array], pa.Array]
    bytes_at_once: int

    def lists(self, texts: pa.Array | pa.ChunkedArray) -> Iterator[pa.Array]:
        # Arrow's memory pool would otherwise retain the memory freed by earlier steps and tasks.
        pa.default_memory_pool().release_unused()
        for batch in iter_text_batches(texts, self.bytes_at_once):
            yield self.extract(
                batch.combine_chunks() if isinstance(batch, pa.ChunkedArray) else batch
            )


def count_features(texts: DataFrame, feature: Feature) -> DataFrame:
    """Return every feature in `text` with its `count` over the `counted` rows, pre-aggregating within each task."""

    def partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partials = [
                pa.table(
                    [
                        counts.field("values"),
                        pc.multiply(counts.field("counts"), weight),
                    ],
                    [feature.name, "count"],
                )
                for weight in (0, 1)
                for lists in feature.lists(
                    batch["text"].filter(pc.equal(batch["counted"], bool(weight)))
                )
                for counts in [lists.flatten().value_counts()]
            ]
            totals = (
                pa.concat_tables(partials)
                .group_by(feature.name, use_threads=False)
                .aggregate([("count", "sum")])
            )
            yield from totals.rename_columns({"count_sum": "count"}).to_batches()

    batch_counts = texts.select("text", "counted").mapInArrow(
        partial_counts, f"{feature.name} {feature.type}, count long"
    )
    return batch_counts.groupBy(feature.name).agg(F.sum("count").alias("count"))


def sum_over_features(
    texts: DataFrame, tables: Sequence[tuple[Feature, DataFrame]], block_bytes: int
) -> DataFrame:
    """Replace `text` in each row with the sum of each lookup table's value columns over that text's features.

    Each table must contain every feature of the texts exactly once. Texts are shuffled once, hash-partitioned on the
    whole row into blocks of about `block_bytes`, one per task. Hashing cannot spread exact duplicates, so a row whose
    duplicates would fill a block is summed once and the result is joined back to every copy.
    """
    row_sizes = materialize(
        texts.select(
            row_key(texts), (octet_length("text") + _BYTES_PER_ROW).alias("bytes")
        )
    )
    total_bytes = row_sizes.agg(F.sum("bytes")).first()[0] or 0
    num_blocks = max(
        math.ceil(total_bytes / block_bytes),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    duplicate_sizes = row_sizes.groupBy("key").agg(
        (F.sum("bytes") - F.max("bytes")).alias("bytes")
    )
    hot_keys = materialize(
        duplicate_sizes.filter(col("bytes") > block_bytes).select("key")
    )
    if hot_keys.isEmpty():
        return _sum_in_blocks(texts, tables, num_blocks)

    keyed = texts.select("*", row_key(texts))
    hot_rows = keyed.join(hot_keys, "key", "semi").dropDuplicates(["key"])
    sums = materialize(
        _sum_in_blocks(
            keyed.join(hot_keys, "key", "anti").unionByName(hot_rows),
            tables,
            num_blocks,
        )
    )
    hot_sums = lookup_join(
        row_sizes.select("key"),
        materialize(sums.join(hot_keys, "key", "semi")),
        "key",
        "inner",
    )
    return sums.join(hot_keys, "key", "anti").unionByName(hot_sums).drop("key")


def _sum_in_blocks(
    texts: DataFrame, tables: Sequence[tuple[Feature, DataFrame]], num_blocks: int
) -> DataFrame:
    blocks = one_group_per_task(
        texts.withColumn("block", expr(f"pmod(hash(*), {num_blocks})")),
        "block",
        num_blocks,
    )
    lookups = [
        _distinct_features(blocks, feature).join(table, feature.name)
        for feature, table in tables
    ]
    lookup_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), lookups
    )

    value_cols = [
        (feature, table.drop(feature.name).columns) for feature, table in tables
    ]
    schema = StructType(
        [
            *texts.drop("text").schema,
            *(lookup_df.schema[name] for _, names in value_cols for name in names),
        ]
    )

    def sum_block(block: pa.Table, lookup: pa.Table) -> pa.Table:
        result = block.drop_columns(["text", "block"])
        for feature, names in value_cols:
            table = lookup.select([feature.name, *names]).drop_null().combine_chunks()
            sums = pa.concat_tables(
                _sum_feature_values(lists, table)
                for lists in feature.lists(block["text"])
            )
            for name in names:
                result = result.append_column(name, sums[name])
        return result

    return blocks.cogroup(
        one_group_per_task(lookup_df, "block", num_blocks)
    ).applyInArrow(sum_block, schema)


def _distinct_features(blocks: GroupedData, feature: Feature) -> DataFrame:
    def extract_distinct(block: pa.Table) -> pa.Table:
        distinct = pa.chunked_array(
            [lists.flatten().unique() for lists in feature.lists(block["text"])]
        ).unique()
        return pa.table(
            [pa.repeat(block["block"][0], len(distinct)), distinct],
            ["block", feature.name],
        )

    return blocks.applyInArrow(
        extract_distinct, f"block int, {feature.name} {feature.type}"
    )


def _sum_feature_values(feature_lists: pa.Array, table: pa.Table) -> pa.Table:
    """Sum the value columns of `table` over each feature list, using its first column as the lookup key."""
    row_idx = pc.index_in(feature_lists.flatten(), table.column(0)).to_numpy()
    starts = feature_lists.offsets.to_numpy()[:-1]
    return pa.table(
        {
            name: np.add.reduceat(table[name].to_numpy()[row_idx], starts)
            for name in table.column_names[1:]
        }
    )
