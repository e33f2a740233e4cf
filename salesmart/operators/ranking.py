"""Top row per group, running totals, row numbers and exact medians, without sorting a table or group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    isnotnull,
    lit,
    spark_partition_id,
    struct,
)

from salesmart.session import materialize


def max_row_per_group(
    df: DataFrame, per: Sequence[str], by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest `by` values in each group (nulls sort lowest), plus any `extra_aggs`.

    Using an aggregate instead of a window allows map-side partial aggregation, so even a heavily
    duplicated key shuffles only one row per task.
    """
    sort_columns = [*by, *(name for name in df.columns if name not in (*per, *by))]
    aggregated = df.groupBy(*per).agg(
        expr(f"max(struct({', '.join(sort_columns)})) AS _row"), *extra_aggs
    )
    row_columns = [name if name in per else f"_row.{name}" for name in df.columns]
    extra_columns = [name for name in aggregated.columns if name not in (*per, "_row")]
    return aggregated.selectExpr(*row_columns, *extra_columns)


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[str | Column],
    sums: Mapping[str, Column],
    per: Sequence[str] = (),
) -> DataFrame:
    """For each entry in `sums`, add its inclusive running total as `<name>` and its group total as `total_<name>`.

    Totals reset for each `per` group. Null is treated as a regular grouping value.

    Rows are range-partitioned in sort order, so a large group spans many partitions. A row's running total
    is the cumulative sum within its partition plus the group's subtotals from earlier partitions. The
    partitions are materialized first because their bounds are sampled and both reads must see the same ones.
    """
    partition_keys = {
        "_group": struct(*per) if per else lit(0),
        "_slice": spark_partition_id(),
    }
    partitioned = materialize(
        df.repartitionByRange(*per, *order_by).withColumns(partition_keys)
    )

    # These two windows run over one subtotal row per group and partition, not the full data.
    group_window = Window.partitionBy("_group")
    running_window = group_window.orderBy("_slice")
    subtotals = partitioned.groupBy(*partition_keys).agg(
        *(F.sum(value).alias(name) for name, value in sums.items())
    )
    offsets = subtotals.select(
        *partition_keys,
        struct(
            *(
                (F.sum(name).over(running_window) - col(name)).alias(name)
                for name in sums
            )
        ).alias("_before"),
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in sums),
    )

    local_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: col("_before")[name] + F.sum(value).over(local_window)
        for name, value in sums.items()
    }
    return (
        partitioned.join(offsets, list(partition_keys))
        .withColumns(running_totals)
        .drop(*partition_keys, "_before")
    )


def with_position(df: DataFrame, *order_by: str | Column) -> DataFrame:
    """Add a `position` column of consecutive row numbers starting at 1."""
    return with_running_totals(df, order_by, {"position": lit(1)}).drop(
        "total_position"
    )


def exact_medians(df: DataFrame, per: Sequence[str], column: str) -> DataFrame:
    """Compute the exact `median` and `value_count` of a column for each group, ignoring nulls.

    Avoids Spark's built-in `median`, which holds all of a group's values in one task's memory.
    """
    frequencies = df.filter(isnotnull(column)).groupBy(*per, column).count()
    cumulative_counts = with_running_totals(
        frequencies, [column], {"seen": col("count")}, per
    )
    # Keep the value that spans the midpoint, or the two values on either side of it.
    middle_values = cumulative_counts.filter(
        "2 * (seen - count) <= total_seen AND total_seen <= 2 * seen"
    )
    return middle_values.groupBy(*per).agg(
        avg(column).alias("median"), F.max("total_seen").alias("value_count")
    )
