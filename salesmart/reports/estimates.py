"""Approximate aggregations using sketches: bounded-size summaries that are built per task and merged losslessly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    isnotnull,
    percentile_approx,
    when,
)

from salesmart.functions.dates import month_of
from salesmart.functions.ids import isin_ids
from salesmart.operators.cleaning import parse_fields

# A HyperLogLog sketch with 2^14 registers is at most 16 KiB and has a standard error of 0.8%.
SKETCH_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def build_daily_sketches(fact: DataFrame) -> DataFrame:
    """Build line counts and HLL sketches of orders and customers per day and category, to be persisted for reuse."""
    return fact.groupBy("order_date", "product_category").agg(
        count("*").alias("line_count"),
        hll_sketch_agg("order_id", SKETCH_PRECISION).alias("orders"),
        hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("customers"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders and customers per month and category. Rows with a null month cover all input days."""
    sketches_with_month = sketches.select("*", month_of("order_date"))
    grouping_sets = [["month", "product_category"], ["product_category"]]
    return sketches_with_month.groupingSets(
        grouping_sets, "month", "product_category"
    ).agg(
        expr("sum(line_count) AS line_count"),
        expr("hll_sketch_estimate(hll_union_agg(orders)) AS order_estimate"),
        expr("hll_sketch_estimate(hll_union_agg(customers)) AS customer_estimate"),
    )


def estimate_revenue_quantiles(
    fact: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate line revenue percentiles per category and country. Results are actual values, not interpolated."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx(
        col("gross_revenue").cast("double"), probabilities, QUANTILE_ACCURACY
    )
    return (
        fact.groupBy("product_category", "customer_country")
        .agg(count("*").alias("line_count"), quantiles.alias("quantiles"))
        .selectExpr(
            "*",
            *(
                f"quantiles[{index}] AS p{percentile}"
                for index, percentile in enumerate(percentiles)
            ),
        )
        .drop("quantiles")
    )


def find_hot_keys(
    raw_feed: DataFrame,
    key_columns: Sequence[str] = ("customer_id", "product_id", "order_id"),
    min_percent: int = 1,
) -> DataFrame:
    """Return the IDs that occur in at least `min_percent` percent of the raw rows with a parseable ID in that column.

    A Misra-Gries sketch yields a few hundred candidates, including every ID that meets the threshold.
    A second scan counts only the candidates, so the counts are exact and other IDs are never shuffled.
    """
    ids = parse_fields(raw_feed, *key_columns)
    candidates_by_column = ids.freqItems(
        list(key_columns), support=min_percent / 200
    ).first()
    candidates = sorted(
        {
            id_
            for frequent_ids in candidates_by_column
            for id_ in frequent_ids
            if id_ is not None
        }
    )
    # Group all other IDs under null so they still count toward the total.
    candidate_id = when(isin_ids("any_id", candidates), col("any_id"))
    counts = (
        ids.unpivot([], list(key_columns), "key_column", "any_id")
        .filter("any_id IS NOT NULL")
        .groupBy("key_column", candidate_id.alias("id"))
        .agg(count("*").alias("estimated_rows"))
        .withColumn(
            "total_rows", F.sum("estimated_rows").over(Window.partitionBy("key_column"))
        )
    )
    return counts.filter(
        isnotnull("id")
        & (col("estimated_rows") * 100 >= col("total_rows") * min_percent)
    )
