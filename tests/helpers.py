"""Helpers for building test tables and comparing results."""

import math
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesmart.session import create_literal_df
from salesmart.sources.snapshot import TABLES

LAST_MONTH = date(2026, 5, 15)
DAY = date(2026, 6, 1)
NEXT_DAY = date(2026, 6, 2)
HEADER = "order_item_id,order_id,order_date,customer_id,product_id,quantity,unit_price,channel"

# Force large-table execution plans on small inputs: no automatic broadcast joins and no partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def make_raw_row(**changes) -> dict:
    """Return a valid raw feed row, with fields overridden by `changes`."""
    return {
        "order_item_id": "1",
        "order_id": "10",
        "order_date": str(DAY),
        "customer_id": "1",
        "product_id": "1",
        "quantity": "2",
        "unit_price": "30.00",
        "channel": "web",
        "source_path": f"inbox/dt={DAY}/orders.csv",
    } | changes


def make_fact_row(**changes) -> dict:
    """Return a valid fact row for batch `DAY`, with fields overridden by `changes`."""
    return {
        "order_item_id": 1,
        "order_id": 10,
        "order_date": DAY,
        "customer_id": 1,
        "customer_tier": "gold",
        "customer_country": "NO",
        "product_id": 1,
        "product_category": "books",
        "quantity": 2,
        "unit_price": 30,
        "unit_cost": 12,
        "gross_revenue": 60,
        "gross_margin": 36,
        "margin_pct": 60,
        "channel": "web",
        "etl_run_id": "first",
        "loaded_at": datetime(2026, 1, 1),
        "dt": DAY,
    } | changes


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame with the given schema. Missing fields become null and extra fields are ignored."""
    return create_literal_df(
        spark, ([row.get(name) for name in schema.names] for row in rows), schema
    )


def write_csv_batch(
    landing_dir: Path, dt: date | str, *changes: Mapping[str, str]
) -> str:
    """Write a CSV batch with one raw row (dated `dt` by default) per set of changes, and return its directory."""
    batch_dir = landing_dir / f"dt={dt}"
    batch_dir.mkdir(parents=True, exist_ok=True)
    rows = [make_raw_row(order_date=str(dt)) | overrides for overrides in changes]
    lines = [
        HEADER,
        *(",".join(row[name] for name in HEADER.split(",")) for row in rows),
    ]
    (batch_dir / "orders.csv").write_text("\n".join(lines) + "\n")
    return str(batch_dir)


def write_table(path: Path, schema: StructType, rows: Sequence[Mapping]) -> None:
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def write_snapshot(snapshot_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write a Parquet snapshot and return its path. Unspecified tables are written empty."""
    for name, schema in TABLES.items():
        write_table(snapshot_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(snapshot_dir)


def read_snapshot_rows(snapshot_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{snapshot_dir}/{table_name}.parquet").to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect and sort the rows as tuples, or as scalars if exactly one column is requested."""
    rows = sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def run_sql(snapshot_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on a snapshot and return its (column name, Spark type name) pairs and its rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{snapshot_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        types = [
            _SPARK_TYPE_NAMES.get(name, name)
            for name in (str(dtype).lower() for dtype in result.types)
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(result_df: DataFrame, snapshot_dir: str, sql: str) -> None:
    expected_dtypes, expected_rows = run_sql(snapshot_dir, sql)
    assert result_df.dtypes == expected_dtypes
    assert_same_rows(result_df.collect(), expected_rows)


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-11
) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a relative or absolute `tolerance`."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for got, want in zip(actual, expected):
        if got != want:
            assert all(
                _is_close(a, b, tolerance) for a, b in zip(got, want, strict=True)
            ), f"{got} != {want}"
    assert len(actual) == len(expected)


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_key(row: Sequence) -> tuple:
    """Sort nulls first and use floats only as tiebreakers, since they may differ by rounding error."""
    exact_key = [
        (0,) if value is None else (1,) if isinstance(value, float) else (2, value)
        for value in row
    ]
    return exact_key, [value for value in row if isinstance(value, float)]


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


class SimulatedCrash(BaseException):
    """Simulates a killed process by bypassing `except Exception` handlers."""


def inject_failure(
    target: object, method: str, error: BaseException | None = None
) -> AbstractContextManager:
    return mock.patch.object(target, method, side_effect=error or SimulatedCrash())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_pushed_filters(df: DataFrame) -> str:
    """Return the predicates pushed down to the file scans."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "100000"}):
        return " ".join(re.findall(r"PushedFilters: \[.*?\]", get_physical_plan(df)))


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each Spark stage run inside the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    stage_ids = {
        id_
        for job in jvm_sc.statusTracker().getJobIdsForTag(tag)
        for id_ in tracker.getJobInfo(job).stageIds
    }
    attempts = (
        jvm_sc.statusStore().lastStageAttempt(id_)
        for id_ in sorted(stage_ids)
        if tracker.getStageInfo(id_)
    )
    stages.extend(stage for stage in attempts if stage.numCompleteTasks())
