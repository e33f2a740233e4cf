"""Audit and reconciliation queries."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.queries import query
from salesmart.reports import audits
from salesmart.sources.snapshot import Snapshot


@query
def upsert_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rows an upsert would insert, update or leave unchanged, without writing anything."""
    snapshot = Snapshot(spark, data_dir)
    return audits.preview_upsert(snapshot.staged, snapshot.fact)


@query
def reconcile_feed_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed lines that are missing or different in the warehouse, by order date."""
    snapshot = Snapshot(spark, data_dir)
    return audits.reconcile_feed_with_warehouse(snapshot.feed, snapshot.fact)


@query
def reconcile_summary_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the differences between the stored summary and the fact table."""
    snapshot = Snapshot(spark, data_dir)
    return audits.reconcile_summary_with_fact(snapshot.summary, snapshot.fact)


@query
def audit_fact_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines whose stored measures differ from those recomputed from quantity, price and cost."""
    return audits.find_measure_mismatches(Snapshot(spark, data_dir).fact)


@query
def audit_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find data quality issues in the shop's customer and product tables."""
    snapshot = Snapshot(spark, data_dir)
    return audits.find_dimension_issues(snapshot.customers, snapshot.products)


@query
def restate_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute historical margins using current product costs."""
    snapshot = Snapshot(spark, data_dir)
    return audits.restated_margins(snapshot.fact, snapshot.products)


@query
def price_outlier_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines sold at less than half or more than twice their product's median price."""
    return audits.find_price_outliers(Snapshot(spark, data_dir).fact)


@query
def suspect_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales that violate a business rule, by month and rule."""
    snapshot = Snapshot(spark, data_dir)
    return audits.find_suspect_sales(
        snapshot.fact, snapshot.customers, snapshot.products
    )
