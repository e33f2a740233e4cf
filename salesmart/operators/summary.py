"""Aggregations for the daily sales summary."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, expr

from salesmart.functions.money import rounded_ratio
from salesmart.schemas import SUMMARY_GRAIN


def sales_totals() -> list[Column]:
    """Return aggregate expressions for units, revenue and margin. Margin is null only if it is null on every line."""
    return [
        expr("sum(quantity) AS units_sold"),
        expr("sum(gross_revenue) AS gross_revenue"),
        expr("sum(gross_margin) AS gross_margin"),
    ]


def daily_summary(lines: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Aggregate orders, units, revenue and margin by order date, category, country and any `per` columns.

    Null categories and countries form their own groups. `order_count` is not additive across groups,
    since an order can span several. Despite its name, `avg_order_value` is revenue per line.
    """
    return (
        lines.withColumnRenamed("order_date", "summary_date")
        .groupBy(*per, *SUMMARY_GRAIN)
        .agg(
            count_distinct("order_id").alias("order_count"),
            *sales_totals(),
            count("gross_revenue").alias("line_count"),
        )
        .withColumn(
            "avg_order_value", rounded_ratio(col("gross_revenue"), col("line_count"))
        )
        .drop("line_count")
    )
