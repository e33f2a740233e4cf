"""Queries that run the transform, load and maintenance jobs against a clone of the snapshot's warehouse."""

import logging
from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators.checks import BatchRejected, check_report
from salesmart.operators.enrichment import Dimensions, fact_lines
from salesmart.plans import backfill, load, maintenance
from salesmart.plans.daily import run_day
from salesmart.plans.resume import resume_loads
from salesmart.plans.runs import BatchesFailed, dates_of, raise_breakdowns, runs_of
from salesmart.plans.transform import batch_summaries, stage_lines
from salesmart.queries import query
from salesmart.session import create_scratch_dir
from salesmart.sources.feed import CsvFeed
from salesmart.sources.snapshot import Snapshot
from salesmart.sources.staging import StagingArea
from salesmart.sources.warehouse import (
    FACT_TABLE,
    RUN_LOG_TABLE,
    SUMMARY_TABLE,
    Warehouse,
)

log = logging.getLogger(__name__)

# Batch date and fixed run timestamp used by `daily_order_load`.
SAMPLE_RUN_DATE = date(2026, 6, 1)
SAMPLE_RUN_TIMESTAMP = datetime(2026, 6, 2)


def create_staging_area(spark: SparkSession) -> StagingArea:
    return StagingArea(spark, create_scratch_dir(spark, "staging"))


def replay_daily_load(
    snapshot: Snapshot, read_dimensions: Callable[[], Dimensions], warehouse: Warehouse
) -> None:
    """Write the snapshot's sample batch as CSV files and run the daily job on them."""
    landing_dir = create_scratch_dir(snapshot.spark, "inbox")
    snapshot.archive.unpack(landing_dir, [SAMPLE_RUN_DATE])
    run_sample_daily_load(landing_dir, read_dimensions, warehouse, line_breaks=True)


def run_sample_daily_load(
    landing_dir: str,
    read_dimensions: Callable[[], Dimensions],
    warehouse: Warehouse,
    line_breaks: bool = False,
) -> None:
    """Run the daily job with a fixed run ID and clock. Validation failures are logged, not raised."""
    try:
        run_day(
            f"{landing_dir}/dt={SAMPLE_RUN_DATE}",
            read_dimensions,
            create_staging_area(warehouse.fact.spark),
            warehouse,
            run_id=f"run-{SAMPLE_RUN_DATE}",
            clock=lambda: SAMPLE_RUN_TIMESTAMP,
            line_breaks=line_breaks,
        )
    except BatchRejected as exc:
        log.warning("The run is logged as failed: %s", exc)


def _replay_staged_load(snapshot: Snapshot, warehouse: Warehouse) -> None:
    """Write the snapshot's staged batches to a staging area and run the load job on them."""
    staging = create_staging_area(snapshot.spark)
    runs = runs_of(snapshot.staged)
    stage_lines(staging, snapshot.staged, dates_of(runs))
    try:
        load.load_staged(staging, warehouse, runs)
    except BatchesFailed as exc:
        raise_breakdowns(exc.runs)
        log.warning("Some runs are logged as failed: %s", exc)


@query
def daily_order_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job end to end on one day's CSV files and return the fact table."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse(FACT_TABLE, SUMMARY_TABLE, RUN_LOG_TABLE)
    replay_daily_load(snapshot, lambda: snapshot.dimensions, warehouse)
    return warehouse.fact.read()


@query
def backfill_order_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every batch from its CSV directory and return the fact table."""
    snapshot = Snapshot(spark, data_dir)
    fact_table = snapshot.warehouse(FACT_TABLE).fact
    landing_dir = create_scratch_dir(spark, "inbox")
    snapshot.archive.unpack(landing_dir)
    backfill.backfill_fact(
        CsvFeed(spark, landing_dir, line_breaks=True), snapshot.dimensions, fact_table
    )
    return fact_table.read()


@query
def backfill_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each batch date's summary rows from that batch and return the summary table."""
    snapshot = Snapshot(spark, data_dir)
    summary_table = snapshot.warehouse(SUMMARY_TABLE).summary
    backfill.backfill_summary(snapshot.archive, snapshot.dimensions, summary_table)
    return summary_table.read()


@query
def backfill_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily job for every batch against an empty warehouse and return the run log."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse()
    feed = snapshot.archive
    staging = create_staging_area(spark)
    raise_breakdowns(
        backfill.backfill(feed, lambda: snapshot.dimensions, staging, warehouse)
    )
    return warehouse.run_log.read()


@query
def stage_order_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every batch's fact rows and read them back."""
    snapshot = Snapshot(spark, data_dir)
    staged_table = create_staging_area(spark).fact
    staged_table.write(
        fact_lines(snapshot.feed, snapshot.dimensions), snapshot.archive.batch_dates()
    )
    return staged_table.read()


@query
def stage_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every batch's sales totals by day, category and country, and read them back."""
    snapshot = Snapshot(spark, data_dir)
    staged_table = create_staging_area(spark).summary
    summary_df = batch_summaries(fact_lines(snapshot.feed, snapshot.dimensions))
    staged_table.write(summary_df, snapshot.archive.batch_dates())
    return staged_table.read()


@query
def load_staged_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged batches to files, run the load job on them and return the fact table."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse(FACT_TABLE, SUMMARY_TABLE, RUN_LOG_TABLE)
    _replay_staged_load(snapshot, warehouse)
    return warehouse.fact.read()


@query
def load_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged batches into an empty warehouse and return the run log without timestamps or messages."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse()
    _replay_staged_load(snapshot, warehouse)
    return warehouse.run_log.read().select(
        "run_id", "execution_date", "status", "rows_extracted", "rows_loaded"
    )


@query
def resume_unfinished_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume unfinished loads and return the outcome of each staged run."""
    snapshot = Snapshot(spark, data_dir)
    return resume_loads(snapshot.staged, snapshot.warehouse(FACT_TABLE, RUN_LOG_TABLE))


@query
def load_validated_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the batches that pass validation and return the fact table."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse(FACT_TABLE)
    raise_breakdowns(
        load.load_validated(
            snapshot.staged, warehouse, create_scratch_dir(spark, "rejected")
        )
    )
    return warehouse.fact.read()


@query
def validate_staged_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each data quality check for every staged batch."""
    return check_report(Snapshot(spark, data_dir).staged)


@query
def rebuild_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the summary table from the fact table and return it without `etl_run_id`."""
    warehouse = Snapshot(spark, data_dir).warehouse(FACT_TABLE, SUMMARY_TABLE)
    maintenance.rebuild_summary(warehouse.fact, warehouse.summary)
    return warehouse.summary.read().drop("etl_run_id")


@query
def refresh_touched_summary_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged batches, recompute the affected dates and return the summary table."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.warehouse(FACT_TABLE, SUMMARY_TABLE)
    maintenance.load_and_refresh(snapshot.staged, warehouse.fact, warehouse.summary)
    return warehouse.summary.read()


@query
def repair_unmatched_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing attributes from the current customer and product dimensions and return the updated fact rows."""
    snapshot = Snapshot(spark, data_dir)
    return maintenance.repair_unmatched(
        snapshot.warehouse(FACT_TABLE).fact, snapshot.dimensions
    )
