"""Queries that run individual steps of the daily job on full tables, to inspect their output before it is written."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from salesmart.operators import merge
from salesmart.operators.checks import (
    ON_TIME,
    check_report,
    profile_batches,
    filter_storable_batches,
)
from salesmart.operators.cleaning import (
    clean_lines,
    current_lines,
    is_complete,
    is_positive,
    parse_feed,
    parse_fields,
    parse_field,
)
from salesmart.operators.conform import to_warehouse_types
from salesmart.operators.enrichment import (
    enrich,
    fact_lines,
    with_measures,
    with_run_id,
)
from salesmart.operators.joins import lookup_join_each
from salesmart.operators.run_events import last_ends, opened_runs
from salesmart.operators.summary import daily_summary
from salesmart.plans.load import own_date_rows
from salesmart.plans.runs import dates_of, runs_of
from salesmart.plans.transform import batch_summaries, preview
from salesmart.queries import query
from salesmart.reports.feed import feed_totals
from salesmart.schemas import FACT_COLUMNS, SUMMARY_GRAIN
from salesmart.sources.snapshot import Snapshot


def _select_summary_metrics(
    spark: SparkSession, data_dir: str, *metrics: str
) -> DataFrame:
    return daily_summary(Snapshot(spark, data_dir).fact).select(
        *SUMMARY_GRAIN, *metrics
    )


def _select_measure(spark: SparkSession, data_dir: str, measure: str) -> DataFrame:
    return with_measures(Snapshot(spark, data_dir).fact).select(
        "order_item_id", measure
    )


def _get_check_results(
    spark: SparkSession, data_dir: str, check_name: str
) -> DataFrame:
    report = check_report(Snapshot(spark, data_dir).staged)
    return report.filter(col("check_name") == check_name).select(
        "dt", "violations", "passed"
    )


@query
def cast_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the feed's four ID columns to numeric types."""
    return parse_fields(
        Snapshot(spark, data_dir).feed,
        "order_item_id",
        "order_id",
        "customer_id",
        "product_id",
    )


@query
def cast_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the feed's quantity and unit price to numeric types."""
    return parse_fields(Snapshot(spark, data_dir).feed, "quantity", "unit_price")


@query
def parse_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw order date string with its parsed date and row count."""
    raw_date_counts = (
        Snapshot(spark, data_dir)
        .feed.groupBy("order_date")
        .agg(count("*").alias("row_count"))
    )
    return raw_date_counts.select(
        col("order_date").alias("delivered"),
        parse_field("order_date").alias("order_date"),
        "row_count",
    )


@query
def batch_date_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch date of each feed file."""
    return Snapshot(spark, data_dir).archive.files().withColumn("dt", parse_field("dt"))


@query
def feed_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and distinct orders in the entire feed."""
    return feed_totals(parse_fields(Snapshot(spark, data_dir).feed, "order_id"))


@query
def filter_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed feed rows that have all IDs and an order date."""
    return parse_feed(Snapshot(spark, data_dir).feed).filter(is_complete())


@query
def filter_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed feed rows with a positive quantity and price."""
    return parse_feed(Snapshot(spark, data_dir).feed).filter(is_positive())


@query
def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the entire feed, keeping the latest valid record for each order line."""
    return current_lines(Snapshot(spark, data_dir).feed)


@query
def join_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the cleaned lines with customer tier and country."""
    snapshot = Snapshot(spark, data_dir)
    return lookup_join_each(
        clean_lines(snapshot.feed), customer_id=snapshot.dimensions.customers
    )


@query
def join_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the cleaned lines with product category and unit cost."""
    snapshot = Snapshot(spark, data_dir)
    return lookup_join_each(
        clean_lines(snapshot.feed), product_id=snapshot.dimensions.products
    )


@query
def gross_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute gross revenue for each fact row."""
    return _select_measure(spark, data_dir, "gross_revenue")


@query
def gross_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute gross margin for each fact row."""
    return _select_measure(spark, data_dir, "gross_margin")


@query
def margin_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute margin as a percentage of revenue for each fact row."""
    return _select_measure(spark, data_dir, "margin_pct")


@query
def build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows that the transform produces for every batch."""
    snapshot = Snapshot(spark, data_dir)
    return fact_lines(snapshot.feed, snapshot.dimensions)


@query
def project_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the feed's current lines and select the fact table columns."""
    snapshot = Snapshot(spark, data_dir)
    return enrich(current_lines(snapshot.feed), snapshot.dimensions).select(
        *FACT_COLUMNS
    )


@query
def daily_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by day, category and country directly from the raw feed, after deduplicating lines."""
    snapshot = Snapshot(spark, data_dir)
    return daily_summary(enrich(current_lines(snapshot.feed), snapshot.dimensions))


@query
def agg_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders in the fact table by day, category and country."""
    return _select_summary_metrics(spark, data_dir, "order_count")


@query
def agg_units_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units sold in the fact table by day, category and country."""
    return _select_summary_metrics(spark, data_dir, "units_sold")


@query
def agg_revenue_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue and margin in the fact table by day, category and country."""
    return _select_summary_metrics(spark, data_dir, "gross_revenue", "gross_margin")


@query
def agg_avg_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean line revenue in the fact table by day, category and country."""
    return _select_summary_metrics(spark, data_dir, "avg_order_value")


@query
def preview_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five staged lines."""
    return preview(Snapshot(spark, data_dir).staged)


@query
def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows and summary rows that each staged batch produces."""
    group_counts = (
        Snapshot(spark, data_dir)
        .staged.groupBy("dt", "order_date", *SUMMARY_GRAIN[1:])
        .count()
    )
    return group_counts.groupBy("dt").agg(
        F.sum("count").alias("fact_rows"), count("*").alias("summary_rows")
    )


@query
def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines, columns and unmatched dimension lookups in each staged batch."""
    lines = Snapshot(spark, data_dir).staged
    profile = profile_batches(lines).withColumn(
        "column_count", lit(len(lines.drop("dt").columns))
    )
    return profile.select(
        "dt", "line_count", "column_count", "missing_customers", "missing_products"
    )


@query
def filter_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged lines that the load checks validate: those whose order date equals the batch date."""
    return Snapshot(spark, data_dir).staged.filter(ON_TIME)


@query
def check_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each staged batch has at least one line whose order date equals the batch date."""
    return _get_check_results(spark, data_dir, "not_empty")


@query
def check_revenue_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each staged batch has no negative revenue."""
    return _get_check_results(spark, data_dir, "revenue_non_negative")


@query
def check_margin_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each staged batch's margins are within the allowed range."""
    return _get_check_results(spark, data_dir, "margin_range")


@query
def validate_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first failing check, if any, for each staged batch."""
    return profile_batches(Snapshot(spark, data_dir).staged).select(
        "dt", "failed_check"
    )


@query
def conform_warehouse_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the storable staged batches to warehouse types, rounding amounts to the target scale."""
    return to_warehouse_types(filter_storable_batches(Snapshot(spark, data_dir).staged))


@query
def stamp_run_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged lines with the run IDs that a scheduled reload would assign."""
    return with_run_id(Snapshot(spark, data_dir).staged)


@query
def upsert_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the fact table after upserting the staged batches. Nothing is written."""
    snapshot = Snapshot(spark, data_dir)
    changes = merge.net_changes(filter_storable_batches(snapshot.staged))
    return merge.upsert(snapshot.fact, changes, "order_item_id", keep=["loaded_at"])


@query
def replace_summary_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the summary table after loading the staged batches. Nothing is written."""
    snapshot = Snapshot(spark, data_dir)
    lines = filter_storable_batches(snapshot.staged)
    runs = runs_of(lines)
    summary_rows = own_date_rows(batch_summaries(lines), runs)
    return merge.replace_dates(
        snapshot.summary, summary_rows, "summary_date", dates_of(runs)
    )


@query
def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run log with only the pending start events applied."""
    snapshot = Snapshot(spark, data_dir)
    new_runs = merge.find_new_rows(
        snapshot.run_log, opened_runs(snapshot.run_events), "run_id"
    )
    return snapshot.run_log.unionByName(new_runs)


@query
def update_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run log with only the pending end events applied."""
    snapshot = Snapshot(spark, data_dir)
    return merge.update_by_key(
        snapshot.run_log, last_ends(snapshot.run_events), "run_id"
    )


@query
def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a run log from pending events only, using each run's first start event and last end event."""
    events = Snapshot(spark, data_dir).run_events
    return merge.update_by_key(opened_runs(events), last_ends(events), "run_id")
