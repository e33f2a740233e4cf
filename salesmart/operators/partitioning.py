"""Repartitioning helpers that size partitions by row count.

Adaptive query execution sizes tasks by compressed input bytes. That is a poor estimate of memory use
when a task explodes its rows or the data compresses well.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    spark_partition_id,
)

ROWS_PER_TASK = 1_000_000
_SAMPLES_PER_TASK = 100


def repartition_by_key(df: DataFrame, keys: list[str], row_count: int) -> DataFrame:
    """Hash-partition by `keys`, using `row_count` to target at most about `ROWS_PER_TASK` rows per partition."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, math.ceil(row_count / ROWS_PER_TASK)), *keys)


def repartition_skewed(df: DataFrame, column: str, rows_per_task: int) -> DataFrame:
    """Range-partition by `column` into partitions of about `rows_per_task` rows, splitting hot values across many.

    Rows with the same value are split by source partition and row hash, so retries assign them consistently.
    This cannot separate exact duplicates, so heavily duplicated rows get dedicated partitions.
    """
    row_hash = F.hash(*df.columns)
    num_partitions = max(1, math.ceil(df.count() / rows_per_task))

    def range_partition(subset: DataFrame) -> DataFrame:
        with_origin = subset.withColumn("_origin", spark_partition_id())
        return with_origin.repartitionByRange(
            num_partitions, column, "_origin", row_hash
        ).drop("_origin")

    # Skip skew detection for up to two partitions, as neither can exceed twice the target size.
    hot_hashes = (
        _find_hot_values(df, row_hash, rows_per_task) if num_partitions > 2 else []
    )
    if not hot_hashes:
        return range_partition(df)
    is_hot = row_hash.isin(hot_hashes)
    return range_partition(df.filter(~is_hot)).union(
        _repartition_duplicates(df.filter(is_hot), num_partitions, rows_per_task)
    )


def _find_hot_values(df: DataFrame, column: Column, rows_per_task: int) -> list[int]:
    """Use a sample to find values that would fill at least half a partition (at most about two per partition)."""
    fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task)
    sample_counts = df.sample(fraction, seed=0).groupBy(column.alias("value")).count()
    return [
        row.value
        for row in sample_counts.filter(
            col("count") >= fraction * rows_per_task / 2
        ).collect()
    ]


def _repartition_duplicates(
    df: DataFrame, num_partitions: int, rows_per_task: int
) -> DataFrame:
    """Repartition duplicates by shuffling one row per `rows_per_task` copies, then exploding to restore them all."""
    chunk_start = col("_first")
    copy_count = col("_copies")
    row_counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    chunks = row_counts.withColumn(
        "_first", explode(sequence(lit(1), copy_count, lit(rows_per_task)))
    )
    repartitioned = chunks.repartitionByRange(num_partitions, *df.columns, chunk_start)
    copy_indices = sequence(
        chunk_start, least(chunk_start + rows_per_task - 1, copy_count)
    )
    return repartitioned.withColumn("_copy", explode(copy_indices)).select(*df.columns)
