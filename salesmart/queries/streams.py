"""Queries that run each streaming job until all of the snapshot's files are processed."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.queries import query
from salesmart.session import create_scratch_dir
from salesmart.sources.snapshot import Snapshot
from salesmart.streaming import orders
from salesmart.streaming.runner import StreamConfig
from salesmart.streaming.runs import RunMonitor


def _create_live_tables(spark: SparkSession) -> orders.LiveTables:
    return orders.LiveTables(spark, create_scratch_dir(spark, "live"))


def _create_available_now_config(spark: SparkSession) -> StreamConfig:
    return StreamConfig(create_scratch_dir(spark, "progress"))


@query
def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingestion stream and return the distinct valid feed records it stores."""
    raw_feed = Snapshot(spark, data_dir).feed_stream
    tables = _create_live_tables(spark)
    orders.ingest(
        raw_feed, tables, _create_available_now_config(spark)
    ).awaitTermination()
    return tables.deliveries.read()


@query
def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fact upsert stream and return the current version of each order line."""
    snapshot = Snapshot(spark, data_dir)
    tables = _create_live_tables(spark)
    raw_feed = snapshot.feed_stream
    orders.maintain_fact(
        raw_feed, snapshot.dimensions, tables, _create_available_now_config(spark)
    ).awaitTermination()
    return tables.fact.read()


@query
def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the summary stream and return the daily summary of the current lines."""
    snapshot = Snapshot(spark, data_dir)
    tables = _create_live_tables(spark)
    raw_feed = snapshot.feed_stream
    orders.maintain_summary(
        raw_feed, snapshot.dimensions, tables, _create_available_now_config(spark)
    ).awaitTermination()
    return tables.summary.read()


@query
def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality stream and return each file's rejected and late row counts and alert flag."""
    raw_feed = Snapshot(spark, data_dir).feed_stream
    tables = _create_live_tables(spark)
    orders.monitor_quality(
        raw_feed, tables, _create_available_now_config(spark)
    ).awaitTermination()
    return tables.file_quality.read().drop("dt")


@query
def stream_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the run event stream and return the status of each load run."""
    monitor = RunMonitor(spark, create_scratch_dir(spark, "live"))
    events = Snapshot(spark, data_dir).stream("etl_run_events")
    monitor.follow(events, _create_available_now_config(spark)).awaitTermination()
    return monitor.status()
