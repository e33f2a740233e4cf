from datetime import date

import pyarrow.parquet as pq
import pytest

from salesmart.schemas import FACT_SCHEMA
from salesmart.sources.parquet_table import ParquetTable
from tests.helpers import (
    DAY,
    LAST_MONTH,
    NEXT_DAY,
    SimulatedCrash,
    make_fact_row,
    make_df,
    get_physical_plan,
    get_pushed_filters,
    inject_failure,
    values,
    write_table,
)

LAST_YEAR = date(2025, 6, 1)


def open_table(spark, tmp_path, period="month"):
    return ParquetTable(
        spark, tmp_path / "table", FACT_SCHEMA, "order_date", "order_item_id", period
    )


def lines(spark, dates_by_id):
    return make_df(
        spark,
        FACT_SCHEMA,
        [
            make_fact_row(order_item_id=id_, order_date=day)
            for id_, day in dates_by_id.items()
        ],
    )


def test_upsert_across_all_partitions_writes_only_batch_rows(spark, tmp_path):
    table = open_table(spark, tmp_path)
    history = {id_: date(2025, id_ % 12 + 1, 28) for id_ in range(1200)}
    table.append(lines(spark, history))
    files_before = set(tmp_path.rglob("*.parquet"))
    batch = dict.fromkeys([*range(12), 5000], DAY)

    assert table.upsert(lines(spark, batch)) == 13

    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in set(tmp_path.rglob("*.parquet")) - files_before
        )
        == 13
    )
    assert dict(values(table.read(), "order_item_id", "order_date")) == history | batch
    assert (
        table.read([date(2025, 1, 28)]).count() == 99 and table.read().count() == 1201
    )


def test_compaction_rewrites_only_partitions_with_superseded_rows(spark, tmp_path):
    table = open_table(spark, tmp_path)
    table.append(lines(spark, {1: LAST_YEAR, 2: LAST_MONTH, 3: DAY}))
    original_df = table.read()
    table.upsert(lines(spark, {2: LAST_YEAR}))
    table.upsert(lines(spark, {2: DAY, 4: DAY}))
    upserted_df = table.read()

    table.compact()

    replaced_files = set(original_df.inputFiles()) - set(table.read().inputFiles())
    assert {path.split("/")[-2] for path in replaced_files} == {"period=2026-05-01"}
    assert sorted(folder.split("=")[-1] for folder in table.unused_folders()) == [
        "2026-05-01",
        *["corrections"] * 2,
    ]
    assert "Join" not in get_physical_plan(table.read())
    for df in (upserted_df, table.read()):
        assert values(df, "order_item_id", "order_date") == [
            (1, LAST_YEAR),
            (2, DAY),
            (3, DAY),
            (4, DAY),
        ]
    assert values(original_df, "order_date") == [LAST_YEAR, LAST_MONTH, DAY]


def test_read_by_date_prunes_partitions(spark, tmp_path):
    table = open_table(spark, tmp_path, "day")
    table.append(lines(spark, {1: DAY, 2: NEXT_DAY}))
    assert [path.split("/")[-2] for path in table.read([NEXT_DAY]).inputFiles()] == [
        f"period={NEXT_DAY}"
    ]


def test_reopened_table_keeps_original_partition_granularity(spark, tmp_path):
    open_table(spark, tmp_path, "day").append(lines(spark, {1: NEXT_DAY}))
    table = open_table(spark, tmp_path, "month")

    table.upsert(lines(spark, {1: LAST_MONTH}))
    table.compact()

    assert values(table.read(), "order_item_id", "order_date") == [(1, LAST_MONTH)]
    assert [path.split("/")[-2] for path in table.read().inputFiles()] == [
        f"period={LAST_MONTH}"
    ]


def test_upsert_failure_before_commit_leaves_table_unchanged(spark, tmp_path):
    table = open_table(spark, tmp_path)
    table.append(lines(spark, {1: LAST_MONTH, 2: LAST_MONTH}))

    with inject_failure(table, "_publish"), pytest.raises(SimulatedCrash):
        table.upsert(lines(spark, {1: DAY}))

    assert values(table.read(), "order_item_id", "order_date") == [
        (1, LAST_MONTH),
        (2, LAST_MONTH),
    ]
    assert [folder.split("/")[-1] for folder in table.unused_folders()] == [
        "period=corrections"
    ]


def test_adopted_data_is_read_in_place_and_never_modified(spark, tmp_path):
    source_path = tmp_path / "original.parquet"
    write_table(
        source_path,
        FACT_SCHEMA,
        [
            make_fact_row(order_date=LAST_YEAR),
            make_fact_row(order_item_id=2, order_date=LAST_MONTH),
        ],
    )
    original_bytes = source_path.read_bytes()
    table = open_table(spark, tmp_path)
    table.adopt(source_path)

    table.upsert(lines(spark, {2: DAY, 3: LAST_YEAR}))
    table.compact()
    table.upsert(lines(spark, {3: DAY}))

    assert values(table.read(), "order_item_id", "order_date") == [
        (1, LAST_YEAR),
        (2, DAY),
        (3, DAY),
    ]
    assert "LessThan(order_date,2026-05-01)" in get_pushed_filters(table.read())
    assert "EqualTo(order_date,2025-06-01)" in get_pushed_filters(
        table.read([LAST_YEAR])
    )
    assert source_path.read_bytes() == original_bytes
    with pytest.raises(FileExistsError):
        table.adopt(source_path)


def test_conflicting_commit_fails_without_overwriting_concurrent_write(
    spark, tmp_path, monkeypatch
):
    slow_writer = open_table(spark, tmp_path)
    fast_writer = open_table(spark, tmp_path)
    original_publish = slow_writer._publish

    def publish_after_concurrent_write(version):
        fast_writer.append(lines(spark, {1: DAY}))
        original_publish(version)

    monkeypatch.setattr(slow_writer, "_publish", publish_after_concurrent_write)
    with pytest.raises(FileExistsError):
        slow_writer.append(lines(spark, {2: DAY}))
    assert values(slow_writer.read(), "order_item_id") == [1]


def test_micro_batch_append_is_idempotent_per_stream(spark, tmp_path):
    table = open_table(spark, tmp_path)
    for id_, (stream_id, batch_id) in enumerate(
        [("a", 0), ("a", 0), ("b", 0), ("a", 1)]
    ):
        table.append_once(lines(spark, {id_: DAY}), stream_id, batch_id)
    assert values(table.read(), "order_item_id") == [0, 2, 3]

    table.overwrite(table.read())
    table.append_once(lines(spark, {4: DAY}), "a", 1)
    assert values(table.read(), "order_item_id") == [0, 2, 3]
    assert len(table.read().inputFiles()) == 1
