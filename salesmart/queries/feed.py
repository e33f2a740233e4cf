"""Queries that read, clean and profile the order feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, regexp_extract

from salesmart.operators.cleaning import clean_lines, parse_feed
from salesmart.operators.enrichment import fact_lines
from salesmart.plans.file_audit import audit_files
from salesmart.plans.transform import quarantine, show_quality
from salesmart.queries import query
from salesmart.reports import feed as reports
from salesmart.session import materialize, create_scratch_dir
from salesmart.sources.feed import (
    DELIVERED_PATH_EXPR,
    ORIGIN_COLUMN,
    CsvFeed,
    write_feed,
)
from salesmart.sources.snapshot import Snapshot


def replay_feed(snapshot: Snapshot) -> DataFrame:
    """Unpack the snapshot's feed into CSV files in a scratch directory and read them back as raw rows."""
    inbox_dir = create_scratch_dir(snapshot.spark, "inbox")
    snapshot.archive.unpack(inbox_dir)
    return CsvFeed(
        snapshot.spark, inbox_dir, extra_columns=[ORIGIN_COLUMN], line_breaks=True
    ).rows()


@query
def read_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV feed into typed rows, with each file's batch date and original source path."""
    return parse_feed(
        replay_feed(Snapshot(spark, data_dir)), keep=[expr(DELIVERED_PATH_EXPR)]
    )


@query
def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid order lines, deduplicated within each batch."""
    return clean_lines(Snapshot(spark, data_dir).feed)


@query
def quarantine_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows rejected during cleaning and return their raw values and rejection reasons."""
    return quarantine(
        Snapshot(spark, data_dir).archive, create_scratch_dir(spark, "quarantine")
    )


@query
def feed_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch date and counts for each source file."""
    return reports.file_stats(Snapshot(spark, data_dir).feed)


@query
def batch_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's retained rows, and its dropped rows by reason."""
    return reports.row_accounting(Snapshot(spark, data_dir).feed)


@query
def batch_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transformed batch's total and unmatched line counts, and print a preview."""
    snapshot = Snapshot(spark, data_dir)
    lines = materialize(fact_lines(snapshot.feed, snapshot.dimensions))
    return show_quality(lines, snapshot.archive.batch_dates())


@query
def conflicting_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines with conflicting versions within a batch."""
    return reports.conflicting_deliveries(Snapshot(spark, data_dir).feed)


@query
def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each batch by order date to show late-arriving data."""
    return reports.late_arrivals(Snapshot(spark, data_dir).feed)


@query
def line_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each order line with the batch date range in which it was valid."""
    return reports.line_versions(Snapshot(spark, data_dir).feed)


@query
def orphan_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer and product IDs in the feed that are missing from the shop's tables."""
    snapshot = Snapshot(spark, data_dir)
    return reports.orphan_keys(snapshot.feed, snapshot.customers, snapshot.products)


@query
def export_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fact table as a daily CSV feed and read it back as a replay would."""
    export_dir = create_scratch_dir(spark, "export")
    write_feed(Snapshot(spark, data_dir).fact, export_dir)
    return parse_feed(CsvFeed(spark, export_dir, line_breaks=True).rows(), keep=())


@query
def audit_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each raw order file for missing columns and malformed or invalid records."""
    scratch_dir = create_scratch_dir(spark, "delivered")
    Snapshot(spark, data_dir).order_files.write.partitionBy("dt", "file_id").text(
        f"{scratch_dir}/inbox"
    )
    findings = audit_files(spark, f"{scratch_dir}/inbox", f"{scratch_dir}/damaged")
    file_id = regexp_extract("source_path", r"file_id=(-?\d+)/[^/]*$", 1).cast("bigint")
    return findings.select(file_id.alias("file_id"), *findings.columns[1:])
