"""Approximate queries based on data sketches."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators.key_filter import KeyFilter
from salesmart.queries import query
from salesmart.reports import estimates
from salesmart.session import create_scratch_dir, write_and_read
from salesmart.sources.snapshot import Snapshot


@query
def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and buyers per month and overall, using only persisted daily sketches."""
    sketches = estimates.build_daily_sketches(Snapshot(spark, data_dir).fact)
    return estimates.estimate_distinct_counts(
        write_and_read(sketches, f"{create_scratch_dir(spark, 'sketches')}/daily")
    )


@query
def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of line revenue per category and country."""
    return estimates.estimate_revenue_quantiles(Snapshot(spark, data_dir).fact)


@query
def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customer, product and order IDs that appear in at least 1% of feed rows."""
    return estimates.find_hot_keys(Snapshot(spark, data_dir).feed)


@query
def approx_loaded_line_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which staged lines may already be loaded, using a persisted membership filter of fact table keys."""
    snapshot = Snapshot(spark, data_dir)
    filter_path = f"{create_scratch_dir(spark, 'sketches')}/loaded_lines"
    KeyFilter.of(snapshot.fact, "order_item_id").save(filter_path)
    return KeyFilter.load(spark, filter_path).screen(snapshot.staged, "order_item_id")
