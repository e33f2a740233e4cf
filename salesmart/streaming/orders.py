"""Streaming jobs over raw order rows.

Duplicates and corrections can arrive arbitrarily late, so a watermark would drop rows and Spark's state store
would grow to the size of the feed. Each micro-batch is compared with the target table instead. This
makes the result independent of arrival order, and replaying a micro-batch is idempotent.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from salesmart.operators.calendar import distinct_dates
from salesmart.operators.cleaning import (
    current_lines,
    is_valid,
    validate_rows,
    parse_feed,
)
from salesmart.operators.enrichment import Dimensions, enrich
from salesmart.operators.joins import lookup_join_stored
from salesmart.plans.maintenance import upsert_and_refresh
from salesmart.schemas import (
    BATCH_LINE_SCHEMA,
    BIGINT,
    DATE,
    DELIVERY_SCHEMA,
    LINE_VALUE_COLUMNS,
    REJECTED_ROW_SCHEMA,
    SUMMARY_METRICS_SCHEMA,
    TEXT,
    schema,
)
from salesmart.session import materialize
from salesmart.sources.parquet_table import ParquetTable
from salesmart.streaming.runner import StreamConfig

_FILE_QUALITY_SCHEMA = schema(
    source_path=TEXT,
    raw_rows=BIGINT,
    rejected_rows=BIGINT,
    late_rows=BIGINT,
    alert=BooleanType(),
    dt=DATE,
)


class LiveTables:
    """The order streams' output tables under one root folder. Each should be written by only one stream."""

    def __init__(self, spark: SparkSession, root: str):
        self.deliveries = ParquetTable(
            spark, f"{root}/deliveries", DELIVERY_SCHEMA, "dt", period="day"
        )
        self.quarantine = ParquetTable(
            spark, f"{root}/quarantine", schema(REJECTED_ROW_SCHEMA, dt=DATE), "dt"
        )
        self.fact = ParquetTable(
            spark, f"{root}/fact", BATCH_LINE_SCHEMA, "order_date", "order_item_id"
        )
        self.summary = ParquetTable(
            spark, f"{root}/summary", SUMMARY_METRICS_SCHEMA, "summary_date"
        )
        self.file_quality = ParquetTable(
            spark, f"{root}/file_quality", _FILE_QUALITY_SCHEMA, "dt", "source_path"
        )


def ingest(raw: DataFrame, tables: LiveTables, config: StreamConfig) -> StreamingQuery:
    """Append deduplicated valid rows to `deliveries` and every invalid row to `quarantine`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Parse once for both tables, and keep the raw text only for invalid rows.
        validated = materialize(
            validate_rows(batch_df).withColumn(
                "delivered", when(~is_valid(), col("delivered"))
            )
        )
        incoming = validated.filter(is_valid()).select(*DELIVERY_SCHEMA.names)
        # Duplicates share a batch date, so only those partitions need to be read.
        existing = tables.deliveries.read(distinct_dates(validated, "dt"))
        tables.deliveries.append(_get_new_distinct_rows(incoming, existing))
        rejected = validated.filter(~is_valid()).select("delivered.*", "fault.*", "dt")
        tables.quarantine.append_once(rejected, config.checkpoint, batch_id)

    return config.start(raw, process_batch)


def _get_new_distinct_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Like `incoming.subtract(existing)`, but deduplicate before the shuffle to avoid skew from repeated rows."""
    flagged = incoming.withColumn("known", lit(False)).unionByName(
        existing.withColumn("known", lit(True))
    )
    return (
        flagged.groupBy(*incoming.columns)
        .agg(bool_or("known").alias("known"))
        .filter("NOT known")
        .drop("known")
    )


def maintain_fact(
    raw: DataFrame, dimensions: Dimensions, tables: LiveTables, config: StreamConfig
) -> StreamingQuery:
    """Upsert the latest enriched version of each order line into `fact`."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        tables.fact.upsert(
            _get_lines_to_upsert(batch_df, dimensions, tables.fact),
            is_stored=isnotnull("stored_date"),
        )

    return config.start(raw, process_batch, compacting=[tables.fact])


def maintain_summary(
    raw: DataFrame, dimensions: Dimensions, tables: LiveTables, config: StreamConfig
) -> StreamingQuery:
    """Upsert order lines into `fact` and refresh `summary`.

    A corrected line cannot be retracted from a distinct count, so the affected dates are recomputed.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        upsert_and_refresh(
            tables.fact,
            tables.summary,
            _get_lines_to_upsert(batch_df, dimensions, tables.fact),
        )

    return config.start(raw, process_batch, compacting=[tables.fact])


def _get_lines_to_upsert(
    batch_df: DataFrame, dimensions: Dimensions, fact: ParquetTable
) -> DataFrame:
    """Return enriched lines that are new or supersede stored ones, by batch date and then the cleaning tie-breakers.

    This is the only lookup per micro-batch. `stored_date` passes its result to downstream steps.
    """
    precedence = struct("dt", *LINE_VALUE_COLUMNS)
    existing = fact.read().select("order_item_id", precedence.alias("stored"))
    candidates = lookup_join_stored(current_lines(batch_df), existing, "order_item_id")
    changes = candidates.filter(isnull("stored") | (precedence > col("stored")))
    with_stored_date = changes.withColumn("stored_date", col("stored.order_date")).drop(
        "stored"
    )
    return enrich(with_stored_date, dimensions, keep=["stored_date"])


def monitor_quality(
    raw: DataFrame, tables: LiveTables, config: StreamConfig, alert_percent: float = 10
) -> StreamingQuery:
    """Upsert per-file row counts into `file_quality`, with an alert if more than `alert_percent` are rejected.

    This query does use Spark's state store, since the state is only three counters per file.
    """
    counts = (
        parse_feed(raw)
        .withColumn("valid", is_valid())
        .groupBy("source_path", "dt")
        .agg(
            expr("count(*) AS raw_rows"),
            expr("count_if(NOT valid) AS rejected_rows"),
            expr("count_if(valid AND order_date < dt) AS late_rows"),
        )
        .withColumn(
            "alert",
            col("rejected_rows") * 100 > col("raw_rows") * Decimal(str(alert_percent)),
        )
    )
    table = tables.file_quality
    return config.start(
        counts,
        lambda batch_df, _: table.upsert(batch_df),
        mode="update",
        compacting=[table],
    )
