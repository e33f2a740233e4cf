"""Customer reports over the fact table.

The data can be heavily skewed toward one account, such as the guest checkout. Lines are therefore
always aggregated first, so a window partitioned by customer has at most one row per day.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    expr,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    when,
)

from salesmart.functions.dates import date_literal, month_of
from salesmart.operators.calendar import sales_period
from salesmart.operators.ranking import with_running_totals
from salesmart.session import materialize

_MAX_SCORE = 5


def compute_customer_totals(fact: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute order count, revenue, margin and recency per customer. `as_of` defaults to the latest sale date."""
    reference_date = date_literal(as_of or sales_period(fact)[1])
    return fact.groupBy("customer_id").agg(
        datediff(reference_date, F.max("order_date")).alias("recency_days"),
        expr("count(DISTINCT order_id) AS order_count"),
        expr("sum(gross_revenue) AS gross_revenue"),
        expr("sum(gross_margin) AS gross_margin"),
    )


def compute_rfm_scores(fact: DataFrame) -> DataFrame:
    """Return customer totals with RFM quintile scores from 1 to 5, based on the share of customers ranked lower.

    Ties get the same score. The ranking is reduced to a minimum threshold for each score,
    at most fifteen values, so scoring needs no join.
    """
    totals = materialize(compute_customer_totals(fact))
    # Ranking metric for each score. Higher is better.
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("order_count"),
        "spend_score": col("gross_revenue"),
    }
    unpivoted = totals.withColumns(metrics).unpivot([], list(metrics), "score", "merit")
    scores = dict.fromkeys(metrics, lit(1))
    for score_name, points, threshold in sorted(
        _compute_score_thresholds(unpivoted).collect()
    ):
        scores[score_name] = when(metrics[score_name] >= threshold, points).otherwise(
            scores[score_name]
        )
    return totals.withColumns(scores)


def _compute_score_thresholds(metric_values: DataFrame) -> DataFrame:
    """Return the minimum metric value (`merit`) for each `score` and quintile (`points`)."""
    value_counts = metric_values.groupBy("score", "merit").count()
    cumulative_counts = with_running_totals(
        value_counts, ["merit"], {"seen": col("count")}, per=["score"]
    )
    points = expr(f"1 + {_MAX_SCORE} * (seen - count) div total_seen AS points")
    return cumulative_counts.groupBy("score", points).agg(F.min("merit").alias("merit"))


def compute_cohort_retention(fact: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for cohorts defined by first purchase month."""
    cohorts = (
        fact.groupBy("customer_id", month_of("order_date"))
        .agg(F.sum("gross_revenue").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", "month")
        .agg(
            count("*").alias("active_customers"),
            F.sum("revenue").alias("gross_revenue"),
        )
        # Every customer is active in their first month, so the maximum equals the cohort size.
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
    )
    return cohorts.selectExpr(
        "cohort_month",
        "int(months_between(month, cohort_month)) AS months_since",
        "cohort_size",
        "active_customers",
        "active_customers / cohort_size AS retention",
        "gross_revenue",
    )


def build_tier_history(fact: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's tier, using the tier on each day's last line.

    `valid_to` is exclusive and is null for the current record.
    """
    daily_tiers = (
        fact.filter("customer_tier IS NOT NULL")
        .groupBy("customer_id", "order_date", "customer_tier")
        .agg(F.max("order_item_id").alias("last_line"))
        # Each customer now has at most one row per day and tier. Shuffle by customer once for all later steps.
        .repartition("customer_id")
        .groupBy("customer_id", "order_date")
        .agg(max_by("customer_tier", "last_line").alias("customer_tier"))
    )
    customer_window = Window.partitionBy("customer_id")
    ordered_window = customer_window.orderBy("order_date")
    numbered_days = daily_tiers.select(
        "*",
        col("customer_tier")
        .eqNullSafe(lag("customer_tier").over(ordered_window))
        .alias("continues"),
        row_number().over(ordered_window).alias("day_number"),
        count("*").over(customer_window).alias("day_count"),
    )
    next_start = coalesce(lead("day_number").over(ordered_window), col("day_count") + 1)
    return numbered_days.filter("NOT continues").select(
        "customer_id",
        col("order_date").alias("valid_from"),
        lead("order_date").over(ordered_window).alias("valid_to"),
        "customer_tier",
        (next_start - col("day_number")).alias("order_days"),
    )
