import math

import pytest

from salesmart.cli import main
from salesmart.plans.transform import stage_lines
from salesmart.schemas import FLOAT_BATCH_LINE_SCHEMA
from salesmart.sources.database import Database
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming.orders import LiveTables
from tests.helpers import DAY, NEXT_DAY, write_csv_batch, make_fact_row, make_df, values


def run(command: str, **options) -> int:
    return main(
        [
            *command.split(),
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_loads_synthetic_shop_database_into_warehouse_database(spark, tmp_path):
    shop_db = Database.embedded(spark)
    warehouse_db = Database.embedded(spark)
    common_options = {"staging": tmp_path / "staging", "warehouse": warehouse_db.url}

    assert run("invent-shop", shop=shop_db.url, date=DAY) == 0
    assert (
        run(
            "invent-feed --dirty",
            shop=shop_db.url,
            feed=tmp_path / "inbox",
            date=DAY,
            lines=1000,
        )
        == 0
    )
    assert (
        run(
            "daily",
            feed=tmp_path / f"inbox/dt={DAY}",
            shop=shop_db.url,
            run_id="first",
            **common_options,
        )
        == 0
    )
    assert run("reload", date=DAY, run_id="second", **common_options) == 0

    warehouse = Warehouse.in_database(warehouse_db)
    loaded_count = warehouse.fact.read().filter("etl_run_id = 'second'").count()
    assert 940 < loaded_count < 1000
    assert (
        values(warehouse.run_log.read(), "status", "rows_loaded")
        == [("SUCCESS", loaded_count)] * 2
    )


def test_jobs_run_end_to_end_on_file_storage(spark, tmp_path):
    shop, feed, staging, warehouse = (
        tmp_path / name for name in ("shop", "inbox", "staging", "warehouse")
    )
    run("invent-shop", shop=shop, date=DAY)
    run("invent-feed", shop=shop, feed=feed, date=DAY, lines=300)
    write_csv_batch(feed, NEXT_DAY)

    assert run("stage", feed=feed, shop=shop, staging=staging, last=DAY) == 0
    assert run("load", staging=staging, warehouse=warehouse, fact_period="day") == 0
    assert (
        run(
            "backfill",
            feed=feed,
            shop=shop,
            staging=staging,
            warehouse=warehouse,
            first=NEXT_DAY,
        )
        == 1
    )
    assert run("resume", staging=staging, warehouse=warehouse) == 0
    assert (
        run(
            "load-validated",
            staging=staging,
            warehouse=warehouse,
            rejected=tmp_path / "rejected",
        )
        == 0
    )
    assert run("load-and-refresh", staging=staging, warehouse=warehouse) == 0
    partition_dirs = {
        name: staging / name / f"dt={DAY}" for name in ("fact", "summary")
    }
    assert run("load-folders", warehouse=warehouse, date=DAY, **partition_dirs) == 0
    assert run("quarantine", feed=feed, rejected=tmp_path / "quarantine") == 0
    assert run("rebuild-summary", warehouse=warehouse) == 0
    assert run("repair", shop=shop, warehouse=warehouse) == 0
    assert run("compact", warehouse=warehouse) == 0
    assert run("audit-files", feed=feed, rejected=tmp_path / "damaged") == 0
    assert run("export", warehouse=warehouse, feed=tmp_path / "replay") == 0
    assert (
        run(
            "follow --line-breaks",
            feed=tmp_path / "replay",
            shop=shop,
            tables=tmp_path / "live",
        )
        == 0
    )

    batch_summary = values(
        Warehouse.in_folder(spark, warehouse).summary.read().drop("etl_run_id")
    )
    assert (
        batch_summary
        and values(LiveTables(spark, tmp_path / "live").summary.read()) == batch_summary
    )


@pytest.mark.parametrize("command", ["load", "load-and-refresh"])
def test_load_exits_nonzero_on_rejected_batch(spark, tmp_path, staging, command):
    stage_lines(
        staging,
        make_df(spark, FLOAT_BATCH_LINE_SCHEMA, [make_fact_row(unit_cost=math.nan)]),
        [DAY],
    )
    assert (
        run(command, staging=tmp_path / "staging", warehouse=tmp_path / "warehouse")
        == 1
    )


def test_runs_builtin_query_by_name(spark, tmp_path, typical):
    assert (
        run(
            "query",
            name="validate_staged_batches",
            snapshot=typical,
            output=tmp_path / "report",
        )
        == 0
    )
    assert not spark.read.parquet(str(tmp_path / "report")).isEmpty()
    with pytest.raises(SystemExit, match="order_totals"):
        run("query", name="nonsense", snapshot=typical)
