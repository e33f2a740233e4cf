"""Queries that extract from and load into a relational database over JDBC.

Configure the connection with `spark.salesmart.jdbc.url` and, if needed, `.user` and `.password` under the
same prefix. In local mode the URL is optional and defaults to the embedded, in-process Derby database
bundled with Spark. Tables get unique names, so existing data is never modified.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators.checks import filter_storable_batches
from salesmart.operators.enrichment import price_list
from salesmart.operators.merge import find_new_rows
from salesmart.operators.run_events import opened_runs
from salesmart.plans.backfill import backfill_summary
from salesmart.plans.load import load_fact, load_summary
from salesmart.plans.maintenance import rebuild_summary
from salesmart.plans.runs import runs_of
from salesmart.plans.transform import batch_summaries
from salesmart.queries import query
from salesmart.queries.loads import replay_daily_load
from salesmart.session import is_local_mode
from salesmart.sources.database import Database
from salesmart.sources.shop import Shop
from salesmart.sources.snapshot import Snapshot
from salesmart.sources.warehouse import FACT_TABLE, Warehouse

_JDBC_CONF_PREFIX = "spark.salesmart.jdbc"


def _get_scratch_database(spark: SparkSession) -> Database:
    url = spark.conf.get(f"{_JDBC_CONF_PREFIX}.url", None)
    if url:
        credentials = {
            name: spark.conf.get(f"{_JDBC_CONF_PREFIX}.{name}", None)
            for name in ("user", "password")
        }
        return Database(
            spark,
            url,
            {name: value for name, value in credentials.items() if value is not None},
        )
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {_JDBC_CONF_PREFIX}.url to a database that all executors can reach"
        )
    return Database.embedded(spark)


def _generate_table_names(*prefixes: str) -> list[str]:
    return [f"{prefix}_{uuid.uuid4().hex}" for prefix in prefixes]


def _create_shop(spark: SparkSession) -> Shop:
    return Shop.in_database(
        _get_scratch_database(spark), *_generate_table_names("customers", "products")
    )


def _create_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.in_database(
        _get_scratch_database(spark),
        *_generate_table_names("fact", "summary", "run_log"),
    )


def _create_shop_from_snapshot(snapshot: Snapshot) -> Shop:
    shop = _create_shop(snapshot.spark)
    shop.customers.overwrite(snapshot.customers)
    shop.products.overwrite(snapshot.products)
    return shop


@query
def db_extract_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the customer attributes required by the transform from a database."""
    shop = _create_shop(spark)
    shop.customers.append(Snapshot(spark, data_dir).customers)
    return shop.customer_attributes()


@query
def db_extract_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract product categories, costs and list prices from a database."""
    shop = _create_shop(spark)
    shop.products.overwrite(Snapshot(spark, data_dir).products)
    return shop.product_attributes()


@query
def db_upsert_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged batches into a JDBC fact table and return its contents."""
    snapshot = Snapshot(spark, data_dir)
    fact = _create_warehouse(spark).fact
    fact.overwrite(snapshot.fact)
    load_fact(fact, filter_storable_batches(snapshot.staged))
    return fact.read()


@query
def db_replace_summary_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each staged batch's date in a JDBC summary table and return its contents."""
    snapshot = Snapshot(spark, data_dir)
    summary = _create_warehouse(spark).summary
    summary.overwrite(snapshot.summary)
    lines = filter_storable_batches(snapshot.staged)
    load_summary(summary, batch_summaries(lines), runs_of(lines))
    return summary.read()


@query
def db_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily job with a JDBC shop and a new JDBC warehouse, and return the fact table."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = _create_warehouse(spark)
    replay_daily_load(
        snapshot, _create_shop_from_snapshot(snapshot).dimensions, warehouse
    )
    return warehouse.fact.read()


@query
def scan_customers_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension a run extracts from the shop database, with fact table column names."""
    return _create_shop_from_snapshot(Snapshot(spark, data_dir)).dimensions().customers


@query
def scan_products_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension a run extracts from the shop database, with fact table column names."""
    return _create_shop_from_snapshot(Snapshot(spark, data_dir)).dimensions().products


@query
def scan_price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid list prices in the shop database, used to generate synthetic feeds."""
    shop = _create_shop(spark)
    shop.products.overwrite(Snapshot(spark, data_dir).products)
    return price_list(shop.product_attributes())


@query
def sink_jdbc_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a JDBC summary table with a full rebuild from the fact table and return its contents."""
    snapshot = Snapshot(spark, data_dir)
    summary = _create_warehouse(spark).summary
    summary.overwrite(snapshot.summary)
    rebuild_summary(snapshot.warehouse(FACT_TABLE).fact, summary)
    return summary.read()


@query
def sink_jdbc_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the existing runs, then the newly started ones, to a JDBC run log and return its contents."""
    snapshot = Snapshot(spark, data_dir)
    run_log = _create_warehouse(spark).run_log
    run_log.append(snapshot.run_log)
    run_log.append(
        find_new_rows(snapshot.run_log, opened_runs(snapshot.run_events), "run_id")
    )
    return run_log.read()


@query
def sink_jdbc_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged batches into a JDBC fact table that does not exist yet and return its contents."""
    fact = _create_warehouse(spark).fact
    load_fact(fact, filter_storable_batches(Snapshot(spark, data_dir).staged))
    return fact.read()


@query
def sink_jdbc_replace_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a JDBC summary table from the raw feed, overwriting each batch date, and return its contents."""
    snapshot = Snapshot(spark, data_dir)
    summary = _create_warehouse(spark).summary
    summary.overwrite(snapshot.summary)
    backfill_summary(snapshot.archive, snapshot.dimensions, summary)
    return summary.read()
