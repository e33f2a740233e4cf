import math
from datetime import datetime

import pytest
from salesmart.plans.load import load_staged, load_validated
from salesmart.plans.resume import resume_loads
from salesmart.schemas import FLOAT_BATCH_LINE_SCHEMA, RUN_LOG_SCHEMA
from salesmart.sources.parquet_table import ParquetTable
from tests.helpers import (
    DAY,
    LAST_MONTH,
    NEXT_DAY,
    SimulatedCrash,
    make_fact_row,
    make_df,
    inject_failure,
    values,
)

OLD_TIMESTAMP = datetime(2026, 1, 1)


def make_batches(spark, overrides_by_date):
    """Build one on-time order line per batch, deriving its item ID and run ID from the day of the month."""
    rows = [
        make_fact_row(
            dt=dt, order_date=dt, order_item_id=dt.day, etl_run_id=f"r{dt.day}"
        )
        | overrides
        for dt, overrides in overrides_by_date.items()
    ]
    return make_df(spark, FLOAT_BATCH_LINE_SCHEMA, rows)


def get_run_outcomes(warehouse):
    return values(
        warehouse.run_log.read(), "run_id", "status", "rows_extracted", "rows_loaded"
    )


@pytest.fixture
def mixed(spark):
    """Return three batches: one incompatible with the warehouse types, one failing a quality check, and one valid."""
    return make_batches(
        spark,
        {LAST_MONTH: {"unit_cost": math.nan}, DAY: {"gross_revenue": -1}, NEXT_DAY: {}},
    )


def test_validated_load_quarantines_invalid_batches(
    spark, tmp_path, mixed, parquet_warehouse
):
    rejected_dir = str(tmp_path / "rejected")
    load_validated(mixed, parquet_warehouse, rejected_dir)

    assert values(spark.read.parquet(rejected_dir), "dt", "failed_check") == [
        (LAST_MONTH, "storable"),
        (DAY, "revenue_non_negative"),
    ]
    assert values(parquet_warehouse.fact.read(), "order_item_id") == [2]
    assert values(parquet_warehouse.summary.read(), "summary_date") == [NEXT_DAY]
    assert get_run_outcomes(parquet_warehouse) == [
        ("r1", "FAILED", 1, 0),
        ("r15", "FAILED", 1, 0),
        ("r2", "SUCCESS", 1, 1),
    ]


@pytest.mark.parametrize("step", ["upsert", "replace_dates", "update"])
def test_resume_can_be_retried_after_crash(spark, parquet_warehouse, step):
    batches_df = make_batches(spark, {LAST_MONTH: {}, DAY: {}, NEXT_DAY: {}})
    previous_runs = [
        {"run_id": "r15", "status": "SUCCESS", "started_at": OLD_TIMESTAMP},
        {
            "run_id": "r1",
            "status": "FAILED",
            "started_at": OLD_TIMESTAMP,
            "error_message": "disk full",
        },
    ]
    parquet_warehouse.run_log.overwrite(make_df(spark, RUN_LOG_SCHEMA, previous_runs))

    with inject_failure(ParquetTable, step), pytest.raises(SimulatedCrash):
        resume_loads(batches_df, parquet_warehouse)
    report_df = resume_loads(batches_df, parquet_warehouse)

    assert values(
        report_df, "etl_run_id", "previous_status", "resumed", "fact_rows"
    ) == [
        ("r1", "FAILED", True, 1),
        ("r15", "SUCCESS", False, 0),
        ("r2", "RUNNING", True, 1),
    ]
    run_log_df = parquet_warehouse.run_log.read()
    assert values(run_log_df, "status", "error_message") == [("SUCCESS", None)] * 3
    assert values(run_log_df.filter("run_id = 'r1'"), "started_at") == [OLD_TIMESTAMP]
    assert values(parquet_warehouse.summary.read(), "summary_date") == [DAY, NEXT_DAY]


def test_error_during_resume_marks_run_as_failed(spark, parquet_warehouse):
    with inject_failure(ParquetTable, "upsert", OSError("disk full")), pytest.raises(
        OSError
    ):
        resume_loads(make_batches(spark, {DAY: {}}), parquet_warehouse)
    assert values(
        parquet_warehouse.run_log.read(), "status", "rows_loaded", "error_message"
    ) == [("FAILED", 0, "disk full")]
