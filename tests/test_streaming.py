"""Streams must reach the same final state regardless of input order, micro-batch boundaries and crash points."""

import random
from collections.abc import Callable
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from salesmart.operators.conform import amounts_as_doubles
from salesmart.queries import feed_sql, streams_sql
from salesmart.sources.feed import CsvFeed
from salesmart.sources.parquet_table import ParquetTable
from salesmart.sources.snapshot import TABLES, Snapshot
from salesmart.streaming import orders
from salesmart.streaming.runner import StreamConfig
from salesmart.streaming.runs import RunMonitor
from tests.helpers import (
    DAY,
    HEADER,
    NEXT_DAY,
    assert_matches_sql,
    write_csv_batch,
    read_snapshot_rows,
    values,
    write_table,
)

NUM_INPUT_BATCHES = 3


@pytest.fixture
def tables(spark, tmp_path):
    return orders.LiveTables(spark, tmp_path / "live")


@pytest.fixture
def schedule(tmp_path):
    return StreamConfig(str(tmp_path / "progress"))


@pytest.fixture
def stream_with_crashes(spark, awkward, tmp_path, monkeypatch):
    """Stream a table's rows in randomized batches. On batch n, crash after the n-th commit and restart."""
    original_publish = ParquetTable._publish

    def inject_crash_after(num_commits: int) -> None:
        published_versions = []

        def publish_then_crash(table, version):
            original_publish(table, version)
            published_versions.append(version)
            if len(published_versions) == num_commits:
                raise OSError("power cut")

        monkeypatch.setattr(ParquetTable, "_publish", publish_then_crash)

    def run_stream(table_name: str, start_query: Callable) -> None:
        rows = read_snapshot_rows(awkward, table_name)
        input_dir = Path(tmp_path, f"{table_name}.parquet")
        random.Random(1).shuffle(rows)
        input_dir.mkdir()
        crash_count = 0
        for batch_index in range(NUM_INPUT_BATCHES):
            write_table(
                input_dir / f"{batch_index}.parquet",
                TABLES[table_name],
                rows[batch_index::NUM_INPUT_BATCHES],
            )
            inject_crash_after(batch_index)
            try:
                start_query(
                    Snapshot(spark, tmp_path).stream(table_name)
                ).awaitTermination()
            except StreamingQueryException as error:
                assert "power cut" in str(error)
                crash_count += 1
                start_query(
                    Snapshot(spark, tmp_path).stream(table_name)
                ).awaitTermination()
        assert crash_count

    return run_stream


def test_ingest_writes_rows_exactly_once(
    awkward, stream_with_crashes, tables, schedule
):
    stream_with_crashes(
        "order_feed", lambda raw_df: orders.ingest(raw_df, tables, schedule)
    )
    assert_matches_sql(
        amounts_as_doubles(tables.deliveries.read()),
        awkward,
        streams_sql.DISTINCT_DELIVERIES,
    )
    assert_matches_sql(
        tables.quarantine.read().drop("dt"), awkward, feed_sql.REJECTED_ROWS
    )


def test_fact_table_keeps_latest_version_of_each_line(
    spark, awkward, stream_with_crashes, tables, schedule
):
    dimensions = Snapshot(spark, awkward).dimensions
    stream_with_crashes(
        "order_feed",
        lambda raw_df: orders.maintain_fact(raw_df, dimensions, tables, schedule),
    )
    assert_matches_sql(
        amounts_as_doubles(tables.fact.read()), awkward, streams_sql.CURRENT_LINES
    )


def test_summary_retracts_superseded_line_versions(
    spark, awkward, stream_with_crashes, tables, schedule
):
    dimensions = Snapshot(spark, awkward).dimensions
    stream_with_crashes(
        "order_feed",
        lambda raw_df: orders.maintain_summary(raw_df, dimensions, tables, schedule),
    )
    assert_matches_sql(
        amounts_as_doubles(tables.summary.read()), awkward, streams_sql.CURRENT_SUMMARY
    )


def test_file_quality_counts_accumulate_across_micro_batches(
    awkward, stream_with_crashes, tables, schedule
):
    stream_with_crashes(
        "order_feed", lambda raw_df: orders.monitor_quality(raw_df, tables, schedule)
    )
    assert_matches_sql(
        tables.file_quality.read().drop("dt"), awkward, streams_sql.FILE_QUALITY
    )


def test_run_status_is_independent_of_event_order(
    spark, tmp_path, awkward, stream_with_crashes, schedule
):
    monitor = RunMonitor(spark, tmp_path / "live")
    stream_with_crashes(
        "etl_run_events", lambda events_df: monitor.follow(events_df, schedule)
    )
    assert_matches_sql(monitor.status(), awkward, streams_sql.RUN_STATUS)


def test_running_stream_discovers_new_csv_files(spark, tmp_path, dimensions, tables):
    input_dir = tmp_path / "inbox"
    write_csv_batch(input_dir, DAY, {})
    config = StreamConfig(str(tmp_path / "progress"), interval="100 milliseconds")
    query = orders.maintain_summary(
        CsvFeed(spark, input_dir).stream(), dimensions, tables, config
    )
    try:
        query.processAllAvailable()
        assert values(tables.summary.read(), "summary_date") == [DAY]
        Path(write_csv_batch(tmp_path / "upload", NEXT_DAY, {})).rename(
            input_dir / f"dt={NEXT_DAY}"
        )
        query.processAllAvailable()
        assert values(tables.summary.read(), "summary_date") == [NEXT_DAY]
    finally:
        query.stop()


def test_reject_rate_alerts_only_above_threshold(spark, tmp_path, tables, schedule):
    write_csv_batch(tmp_path / "inbox", DAY, {"quantity": "0"}, *[{}] * 9)
    write_csv_batch(tmp_path / "inbox", NEXT_DAY, {"quantity": "0"}, *[{}] * 8)
    orders.monitor_quality(
        CsvFeed(spark, tmp_path / "inbox").stream(), tables, schedule
    ).awaitTermination()
    assert values(tables.file_quality.read(), "dt", "alert") == [
        (DAY, False),
        (NEXT_DAY, True),
    ]


def test_each_micro_batch_maps_columns_by_header_and_scans_fact_table_once(
    spark, tmp_path, dimensions, tables, schedule
):
    lines = [
        {"order_item_id": str(id_), "channel": '"web' if id_ == 1 else "web"}
        for id_ in range(1000)
    ]
    batch_dir = Path(write_csv_batch(tmp_path / "inbox", DAY, *lines))
    reversed_header = ",".join(reversed(HEADER.split(",")))
    for line_id in (5, 6):
        (batch_dir / f"resent-{line_id}.csv").write_text(
            f"{reversed_header}\nstore,30,2,1,1,{DAY},11,{line_id}\n"
        )
    raw_df = CsvFeed(spark, tmp_path / "inbox").stream(files_per_trigger=1)

    with mock.patch.object(tables.fact, "_scan", wraps=tables.fact._scan) as scan_spy:
        orders.maintain_fact(raw_df, dimensions, tables, schedule).awaitTermination()

    assert scan_spy.call_count == 3
    assert values(tables.fact.read(), "channel") == ["store"] * 2 + ["web"] * 998


def test_stream_periodically_compacts_upserts(spark, tmp_path, dimensions, tables):
    config = StreamConfig(str(tmp_path / "progress"), compact_every=2)
    for dt in (DAY, NEXT_DAY):
        write_csv_batch(tmp_path / "inbox", dt, {})
        raw_df = CsvFeed(spark, tmp_path / "inbox").stream()
        orders.maintain_fact(raw_df, dimensions, tables, config).awaitTermination()

    assert values(
        spark.read.parquet(*tables.fact.read().inputFiles()), "order_date"
    ) == [NEXT_DAY]
