"""Round-trip queries for the files exchanged between jobs: the CSV feed and staged Parquet."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators.calendar import distinct_dates
from salesmart.operators.checks import filter_storable_batches
from salesmart.operators.cleaning import current_lines, parse_feed
from salesmart.operators.conform import to_warehouse_types
from salesmart.plans.transform import batch_summaries
from salesmart.queries import query
from salesmart.queries.feed import replay_feed
from salesmart.queries.loads import create_staging_area
from salesmart.schemas import FEED_COLUMNS
from salesmart.session import create_scratch_dir
from salesmart.sources.feed import DELIVERED_PATH_EXPR, CsvFeed, write_feed
from salesmart.sources.snapshot import Snapshot
from salesmart.sources.staging import StagedTable


def _round_trip_staging(
    table: StagedTable, df: DataFrame, snapshot: Snapshot
) -> DataFrame:
    """Write `df` to the staging table for the snapshot's staged batch dates and read it back."""
    table.write(df, distinct_dates(snapshot.staged, "dt"))
    return table.read()


@query
def scan_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed from CSV files without casting any columns."""
    return replay_feed(Snapshot(spark, data_dir)).selectExpr(
        *FEED_COLUMNS, DELIVERED_PATH_EXPR
    )


@query
def sink_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest version of each order line to CSV, partitioned by order date, and read it back."""
    export_dir = create_scratch_dir(spark, "export")
    write_feed(current_lines(Snapshot(spark, data_dir).feed), export_dir)
    return parse_feed(CsvFeed(spark, export_dir, line_breaks=True).rows(), keep=())


@query
def scan_staged_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged order lines as the load job reads them from a staging area."""
    snapshot = Snapshot(spark, data_dir)
    return _round_trip_staging(
        create_staging_area(spark).fact, snapshot.staged, snapshot
    )


@query
def sink_fact_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restage the batches with decimal amounts and read them back. Batches that cannot be stored are left empty."""
    snapshot = Snapshot(spark, data_dir)
    return _round_trip_staging(
        create_staging_area(spark).fact,
        to_warehouse_types(filter_storable_batches(snapshot.staged)),
        snapshot,
    )


@query
def sink_summary_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write summaries of the loadable staged batches to a staging area and read them back."""
    snapshot = Snapshot(spark, data_dir)
    return _round_trip_staging(
        create_staging_area(spark).summary,
        batch_summaries(filter_storable_batches(snapshot.staged)),
        snapshot,
    )
