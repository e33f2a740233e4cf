"""Audits and reconciliations that find discrepancies between the feed, the warehouse and the source tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from salesmart.functions.dates import month_of
from salesmart.functions.money import line_margin, line_revenue
from salesmart.functions.text import (
    comparison_key,
    explode_matching_names,
    concat_matching_names,
)
from salesmart.operators.checks import filter_storable_batches
from salesmart.operators.cleaning import current_lines
from salesmart.operators.enrichment import with_measures
from salesmart.operators.joins import (
    lookup_join,
    lookup_join_stored,
    with_accurate_size,
)
from salesmart.operators.merge import net_changes
from salesmart.operators.ranking import exact_medians
from salesmart.schemas import (
    CATEGORIES,
    FACT_COLUMNS,
    LINE_VALUE_COLUMNS,
    MEASURE_COLUMNS,
    SUMMARY_GRAIN,
    TIERS,
)
from salesmart.session import materialize


def _join_stored_lines(
    lines: DataFrame, fact: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join each line to its existing fact row as a `stored` struct, which is null for new lines."""
    stored = fact.select("order_item_id", struct(*columns).alias("stored"))
    return lookup_join_stored(lines, stored, "order_item_id")


def preview_upsert(lines: DataFrame, fact: DataFrame) -> DataFrame:
    """Classify each line that would be loaded as insert, update or unchanged, ignoring run ID changes."""
    compared_columns = [
        name for name in FACT_COLUMNS if name not in ("order_item_id", "etl_run_id")
    ]
    changes = net_changes(filter_storable_batches(lines))
    changed_columns = concat_matching_names(
        {
            name: expr(f"{name} IS DISTINCT FROM stored.{name}")
            for name in compared_columns
        }
    )
    return (
        _join_stored_lines(changes, fact, compared_columns)
        .withColumn("differing", changed_columns)
        .selectExpr(
            "order_item_id",
            "dt",
            "CASE WHEN stored IS NULL THEN 'insert' WHEN differing <> '' THEN 'update' ELSE 'unchanged' END AS action",
            "if(stored IS NULL OR differing = '', NULL, differing) AS changed_columns",
            "stored.order_date AS previous_order_date",
            "coalesce(gross_revenue, 0) - coalesce(stored.gross_revenue, 0) AS revenue_change",
        )
    )


def reconcile_feed_with_warehouse(raw_feed: DataFrame, fact: DataFrame) -> DataFrame:
    """Count the feed's current lines that are missing, different or matching in the warehouse, per order date."""
    match_condition = " AND ".join(
        f"{name} <=> stored.{name}" for name in LINE_VALUE_COLUMNS
    )
    return (
        _join_stored_lines(
            current_lines(raw_feed), fact, [*LINE_VALUE_COLUMNS, "gross_revenue"]
        )
        .groupBy("order_date")
        .agg(
            expr("count(*) AS feed_lines"),
            expr("count_if(stored IS NULL) AS missing_lines"),
            expr(
                f"count_if(stored IS NOT NULL AND NOT ({match_condition})) AS different_lines"
            ),
            expr(f"count_if({match_condition}) AS equal_lines"),
            F.sum(line_revenue()).alias("feed_revenue"),
            expr("coalesce(sum(stored.gross_revenue), 0) AS stored_revenue"),
        )
    )


def reconcile_summary_with_fact(summary: DataFrame, fact: DataFrame) -> DataFrame:
    """Return the stored summary metrics minus the fact table aggregates for every group in either table.

    The fact aggregates are negated, unioned with the summary and summed. This avoids a
    null-safe outer join and also handles duplicate summary rows.
    """
    summary_metrics = summary.selectExpr(
        *SUMMARY_GRAIN,
        "1 AS summary_rows",
        "0 AS fact_lines",
        "order_count AS order_gap",
        "units_sold AS units_gap",
        "gross_revenue AS revenue_gap",
        "gross_margin AS margin_gap",
    )
    negated_fact_metrics = (
        fact.withColumnRenamed("order_date", "summary_date")
        .groupBy(*SUMMARY_GRAIN)
        .agg(
            expr("0 AS summary_rows"),
            expr("count(*) AS fact_lines"),
            expr("-count(DISTINCT order_id) AS order_gap"),
            expr("-sum(quantity) AS units_gap"),
            expr("-sum(gross_revenue) AS revenue_gap"),
            expr("-sum(gross_margin) AS margin_gap"),
        )
    )
    metric_columns = summary_metrics.columns[len(SUMMARY_GRAIN) :]
    return (
        summary_metrics.unionByName(negated_fact_metrics)
        .groupBy(*SUMMARY_GRAIN)
        .agg(*(expr(f"coalesce(sum({name}), 0) AS {name}") for name in metric_columns))
    )


def find_measure_mismatches(fact: DataFrame) -> DataFrame:
    """Return lines whose stored revenue, margin or margin percentage differs from the recomputed value."""
    recomputed = with_measures(fact.withColumn("stored", struct(*MEASURE_COLUMNS)))
    return recomputed.filter(
        " OR ".join(
            f"{name} IS DISTINCT FROM stored.{name}" for name in MEASURE_COLUMNS
        )
    ).selectExpr(
        "order_item_id",
        "stored.gross_revenue",
        "gross_revenue AS expected_revenue",
        "stored.gross_margin",
        "gross_margin AS expected_margin",
        "stored.margin_pct",
        "margin_pct AS expected_margin_pct",
    )


def find_dimension_issues(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per customer or product data quality issue that would split summary groups or distort margins."""
    customer_rules = {
        "bad_tier": _is_false_or_null(col("customer_tier").isin(*TIERS)),
        "bad_country": _is_false_or_null(col("country").rlike(r"^[A-Z]{2}\z")),
        "shared_email": col("is_shared"),
    }
    product_rules = {
        "bad_category": _is_false_or_null(col("category").isin(*CATEGORIES)),
        "bad_cost": _is_false_or_null(expr("unit_cost > 0")),
        "price_below_cost": expr("list_price < unit_cost"),
        "shared_sku": col("is_shared"),
    }

    def find_issues(
        dimension: str, df: DataFrame, unique_column: str, rules: dict[str, Column]
    ) -> DataFrame:
        keyed = df.withColumn("key", comparison_key(unique_column))
        duplicate_keys = (
            keyed.groupBy("key")
            .agg(expr("count(key) > 1 AS is_shared"))
            .filter("is_shared")
        )
        return lookup_join(keyed, with_accurate_size(duplicate_keys), "key").select(
            lit(dimension).alias("dimension"),
            col(f"{dimension}_id").alias("id"),
            explode_matching_names(rules).alias("issue"),
        )

    customer_issues = find_issues("customer", customers, "email", customer_rules)
    return customer_issues.unionByName(
        find_issues("product", products, "sku", product_rules)
    )


def _is_false_or_null(condition: Column) -> Column:
    """Return true where the condition is false or null."""
    return ~condition.eqNullSafe(True)


def find_price_outliers(
    fact: DataFrame, min_lines: int = 5, factor: int = 2
) -> DataFrame:
    """Return lines priced more than `factor` times above or below their product's median (likely data entry errors).

    Products with fewer than `min_lines` lines are skipped because their median is unreliable.
    """
    reliable_medians = exact_medians(fact, ["product_id"], "unit_price").filter(
        f"value_count >= {min_lines} AND median > 0"
    )
    median_prices = materialize(
        reliable_medians.selectExpr("product_id", "median AS median_price")
    )
    direction = f"""CASE WHEN unit_price * {factor} < median_price THEN 'low'
                         WHEN unit_price > median_price * {factor} THEN 'high' END AS direction"""
    return (
        lookup_join(
            fact, median_prices, "product_id", "inner", spread_by="order_item_id"
        )
        .selectExpr(
            "order_item_id", "product_id", "unit_price", "median_price", direction
        )
        .filter("direction IS NOT NULL")
    )


def find_suspect_sales(
    fact: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Summarize sales that pass the load checks but violate a business rule, by month and rule."""
    rules = {
        "discontinued_product": expr("is_discontinued"),
        "inactive_customer": expr("NOT is_active"),
        "before_signup": expr("order_date < signup_date"),
        "sold_at_loss": expr("gross_margin < 0"),
    }
    customer_lookup = customers.select("customer_id", "is_active", "signup_date")
    product_lookup = products.select("product_id", "is_discontinued")
    lines = lookup_join(fact, customer_lookup, "customer_id", spread_by="order_item_id")
    lines = lookup_join(
        lines, product_lookup, "product_id", keys_from=fact, spread_by="order_item_id"
    )
    return (
        lines.withColumn("rule", explode_matching_names(rules))
        .groupBy(month_of("order_date"), "rule")
        .agg(
            expr("count(*) AS line_count"),
            expr("count(DISTINCT order_id) AS order_count"),
            expr("sum(gross_revenue) AS gross_revenue"),
        )
    )


def restated_margins(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Compare stored margin with margin at current costs by month and category, for lines that have both."""
    current_costs = products.selectExpr("product_id", "unit_cost AS cost_today")
    is_comparable = "gross_margin IS NOT NULL AND cost_today IS NOT NULL"
    return (
        lookup_join(fact, current_costs, "product_id", spread_by="order_item_id")
        .groupBy(month_of("order_date"), "product_category")
        .agg(
            expr("count(*) AS line_count"),
            expr(f"count_if({is_comparable}) AS compared_lines"),
            expr(
                f"count_if({is_comparable} AND unit_cost IS DISTINCT FROM cost_today) AS recosted_lines"
            ),
            expr(f"sum(if({is_comparable}, gross_margin, NULL)) AS stored_margin"),
            F.sum(when(expr(is_comparable), line_margin("cost_today"))).alias(
                "restated_margin"
            ),
        )
        .selectExpr("*", "restated_margin - stored_margin AS margin_change")
    )
