"""Snapshots of the shop and warehouse tables, stored as `<name>.parquet` in one folder."""

from pyspark.sql import DataFrame, SparkSession

from salesmart import schemas
from salesmart.operators.enrichment import Dimensions
from salesmart.session import create_scratch_dir
from salesmart.sources.feed import ArchivedFeed
from salesmart.sources.warehouse import (
    FACT_TABLE,
    RUN_LOG_TABLE,
    SUMMARY_TABLE,
    Warehouse,
)

FEED_TABLE = "order_feed"
TABLES = {
    FEED_TABLE: schemas.RAW_FEED_SCHEMA,
    "shop_customers": schemas.CUSTOMER_SCHEMA,
    "shop_products": schemas.PRODUCT_SCHEMA,
    "staged_order_items": schemas.FLOAT_BATCH_LINE_SCHEMA,
    "order_files": schemas.DELIVERED_FILE_SCHEMA,
    "etl_run_events": schemas.RUN_EVENT_SCHEMA,
    FACT_TABLE: schemas.IMPORTED_FACT_SCHEMA,
    SUMMARY_TABLE: schemas.SUMMARY_SCHEMA,
    RUN_LOG_TABLE: schemas.RUN_LOG_SCHEMA,
}


class Snapshot:
    """Read-only access to a snapshot. Jobs that modify tables run against `warehouse()`, an isolated clone."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name]).parquet(self.path(name))

    def stream(self, name: str, files_per_trigger: int = 1000) -> DataFrame:
        """Read the table's files as a stream. The braces make the path a glob, which may match a single file."""
        reader = self.spark.readStream.schema(TABLES[name]).option(
            "maxFilesPerTrigger", files_per_trigger
        )
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    @property
    def feed(self) -> DataFrame:
        """The raw feed rows."""
        return self.table(FEED_TABLE)

    @property
    def feed_stream(self) -> DataFrame:
        """The raw feed rows as a stream."""
        return self.stream(FEED_TABLE)

    @property
    def archive(self) -> ArchivedFeed:
        """The feed as a job source, accessible by batch and file."""
        return ArchivedFeed(self.table(FEED_TABLE))

    @property
    def order_files(self) -> DataFrame:
        """Raw CSV files, exactly as delivered. They are not part of the feed."""
        return self.table("order_files")

    @property
    def customers(self) -> DataFrame:
        return self.table("shop_customers")

    @property
    def products(self) -> DataFrame:
        return self.table("shop_products")

    @property
    def dimensions(self) -> Dimensions:
        return Dimensions.of(self.customers, self.products)

    @property
    def staged(self) -> DataFrame:
        return self.table("staged_order_items")

    @property
    def run_events(self) -> DataFrame:
        return self.table("etl_run_events")

    @property
    def fact(self) -> DataFrame:
        return self.table(FACT_TABLE)

    @property
    def summary(self) -> DataFrame:
        return self.table(SUMMARY_TABLE)

    @property
    def run_log(self) -> DataFrame:
        return self.table(RUN_LOG_TABLE)

    def warehouse(self, *tables_to_clone: str) -> Warehouse:
        """Create a warehouse in scratch space with shallow clones of the named tables. Other tables start empty.

        No rows are copied, and the snapshot is never modified.
        """
        warehouse = Warehouse.in_folder(
            self.spark, create_scratch_dir(self.spark, "warehouse")
        )
        tables = {
            FACT_TABLE: warehouse.fact,
            SUMMARY_TABLE: warehouse.summary,
            RUN_LOG_TABLE: warehouse.run_log,
        }
        for name in tables_to_clone:
            tables[name].adopt(self.path(name))
        return warehouse
