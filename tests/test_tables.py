"""Contract tests for warehouse tables, covering both the Parquet and database backends."""

from datetime import datetime

import pytest
from pyspark.sql.functions import expr

from salesmart.schemas import (
    FACT_SCHEMA,
    RUN_END_SCHEMA,
    RUN_LOG_SCHEMA,
    SUMMARY_SCHEMA,
)
from tests.helpers import DAY, LAST_MONTH, NEXT_DAY, make_fact_row, make_df, values

LATER_TIMESTAMP = datetime(2026, 3, 8, 2, 30)


def summary_rows(spark, *dates_and_run_ids):
    return make_df(
        spark,
        SUMMARY_SCHEMA,
        [
            {"summary_date": day, "etl_run_id": run_id}
            for day, run_id in dates_and_run_ids
        ],
    )


def test_upsert_overwrites_all_but_preserved_columns(spark, warehouse):
    existing_rows = [
        make_fact_row(order_date=LAST_MONTH),
        make_fact_row(order_item_id=2, order_date=LAST_MONTH),
    ]
    updates = [
        make_fact_row(order_id=3, customer_tier=None, loaded_at=LATER_TIMESTAMP),
        make_fact_row(order_item_id=3, loaded_at=LATER_TIMESTAMP),
    ]
    expected_df = make_df(
        spark,
        FACT_SCHEMA,
        [
            updates[0] | {"loaded_at": existing_rows[0]["loaded_at"]},
            existing_rows[1],
            updates[1],
        ],
    )
    warehouse.fact.overwrite(make_df(spark, FACT_SCHEMA, existing_rows))

    for _ in range(2):
        assert (
            warehouse.fact.upsert(
                make_df(spark, FACT_SCHEMA, updates), keep=["loaded_at"]
            )
            == 2
        )
        assert values(warehouse.fact.read()) == values(expected_df)


def test_replace_dates_overwrites_only_specified_dates(spark, warehouse):
    table = warehouse.summary
    table.overwrite(
        summary_rows(
            spark,
            (DAY, "old"),
            (NEXT_DAY, "old"),
            *[(LAST_MONTH, "old")] * 2,
            (None, "old")
        )
    )

    for _ in range(2):
        table.replace_dates(
            summary_rows(spark, (DAY, "new"), (LAST_MONTH, "stray")), [DAY, NEXT_DAY]
        )
        assert values(table.read(), "summary_date", "etl_run_id") == [
            (None, "old"),
            *[(LAST_MONTH, "old")] * 2,
            (DAY, "new"),
        ]
    assert values(table.read([DAY]), "etl_run_id") == ["new"]


def test_missing_table_is_created_on_first_write(spark, warehouse):
    assert warehouse.summary.read().isEmpty()
    warehouse.summary.replace_dates(summary_rows(spark, (DAY, "new")), [DAY])
    assert values(warehouse.summary.read(), "etl_run_id") == ["new"]


def test_overwrite_replaces_all_existing_rows(spark, warehouse):
    warehouse.summary.overwrite(summary_rows(spark, (LAST_MONTH, "old")))
    warehouse.summary.overwrite(summary_rows(spark, (DAY, "new")))
    assert values(warehouse.summary.read(), "etl_run_id") == ["new"]


def test_insert_skips_existing_keys_and_update_skips_missing_keys(spark, warehouse):
    run_log = warehouse.run_log
    run_log.insert_absent(
        make_df(
            spark,
            RUN_LOG_SCHEMA,
            [{"run_id": "a", "dag_id": "first", "error_message": "broke"}],
        )
    )
    second_batch = [
        {"run_id": run_id, "dag_id": "second", "execution_date": DAY} for run_id in "ab"
    ]
    run_log.insert_absent(make_df(spark, RUN_LOG_SCHEMA, second_batch))
    run_log.update(
        make_df(
            spark,
            RUN_END_SCHEMA,
            [{"run_id": run_id, "status": "SUCCESS"} for run_id in "az"],
        )
    )

    assert values(run_log.read(), "run_id", "dag_id", "status", "error_message") == [
        ("a", "first", "SUCCESS", None),
        ("b", "second", None, None),
    ]


def test_partial_write_failure_leaves_table_unchanged(spark, warehouse):
    table = warehouse.summary
    table.overwrite(summary_rows(spark, (DAY, "old")))
    df = summary_rows(spark, (DAY, "fine"), (DAY, "poison")).repartition(
        2, "etl_run_id"
    )
    failing_df = df.withColumn(
        "etl_run_id", expr("if(etl_run_id = 'fine', 'new', raise_error('lost'))")
    )

    with pytest.raises(Exception, match="lost"):
        table.replace_dates(failing_df, [DAY])
    assert values(table.read(), "etl_run_id") == ["old"]
