"""Queries that update and report on the run log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesmart.plans import maintenance
from salesmart.queries import query
from salesmart.reports import runs as reports
from salesmart.sources.snapshot import Snapshot
from salesmart.sources.warehouse import RUN_LOG_TABLE

# Inclusive one-year range in which `plan_reruns` expects a load for every date.
LOADED_DATE_RANGE = (date(2025, 6, 1), date(2026, 5, 31))


@query
def apply_run_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending start and end events and return the updated run log."""
    snapshot = Snapshot(spark, data_dir)
    run_log = snapshot.warehouse(RUN_LOG_TABLE).run_log
    maintenance.apply_run_events(run_log, snapshot.run_events)
    return run_log.read()


@query
def plan_reruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates in `LOADED_DATE_RANGE` that need to be reloaded."""
    return reports.find_dates_to_rerun(
        Snapshot(spark, data_dir).run_log, *LOADED_DATE_RANGE
    )


@query
def run_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize run statuses and durations by DAG and month."""
    return reports.summarize_run_health(Snapshot(spark, data_dir).run_log)


@query
def run_lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run with the fact rows tagged with its run ID."""
    snapshot = Snapshot(spark, data_dir)
    return reports.build_run_lineage(snapshot.fact, snapshot.run_log)
