"""Transform job that converts raw order rows into staged fact lines and summaries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType

from salesmart.operators.checks import profile_batches
from salesmart.operators.cleaning import rejected_rows, parse_field
from salesmart.operators.conform import to_warehouse_types
from salesmart.operators.enrichment import Dimensions, fact_lines
from salesmart.operators.summary import daily_summary
from salesmart.plans.runs import Run, dates_of, run_ids
from salesmart.schemas import FACT_COLUMNS, REJECTED_ROW_SCHEMA
from salesmart.session import scratch_scope
from salesmart.sources.csv_files import layout_errors
from salesmart.sources.feed import Feed
from salesmart.sources.staging import StagedBatch, StagedTable, StagingArea

PREVIEW_ROWS = 5


def batch_summaries(lines: DataFrame) -> DataFrame:
    """Compute the daily summary for each batch. Amounts staged as doubles are cast to decimals first."""
    is_decimal = isinstance(lines.schema["gross_revenue"].dataType, DecimalType)
    return daily_summary(lines if is_decimal else to_warehouse_types(lines), per=["dt"])


def stage_lines(
    staging: StagingArea, lines: DataFrame, dates: Sequence[date]
) -> list[StagedBatch]:
    """Stage fact lines and their summaries, and return the staged batch locations.

    Summaries are computed from the staged files rather than the source.
    """
    staging.fact.write(lines, dates)
    staging.summary.write(batch_summaries(staging.fact.read(dates)), dates)
    return [StagedBatch(staging, dt) for dt in dates]


def stage_batches(
    feed: Feed, dimensions: Dimensions, staging: StagingArea, runs: Sequence[Run]
) -> None:
    """Transform each run's batch, overwrite its staged data and set `run.staged`."""
    dates = dates_of(runs)
    with scratch_scope(), layout_errors():
        batches = stage_lines(
            staging, fact_lines(feed.rows(dates), dimensions, run_ids(runs)), dates
        )
    for run, batch in zip(runs, batches):
        run.staged = batch


def preview(lines: DataFrame) -> DataFrame:
    """Return the fact columns of the first `PREVIEW_ROWS` lines for manual inspection."""
    return (
        lines.orderBy("dt", "order_item_id")
        .limit(PREVIEW_ROWS)
        .selectExpr(*FACT_COLUMNS)
    )


def show_preview(lines: DataFrame) -> None:
    """Print the number of fact columns and the first few rows."""
    sample = preview(lines)
    print(
        f"Fact lines have {len(sample.columns)} columns. The first {PREVIEW_ROWS} rows:"
    )
    sample.show(truncate=False)


def show_quality(lines: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Print a preview and return each batch's total and unmatched line counts."""
    show_preview(lines)
    return profile_batches(lines, dates=dates).select(
        "dt", "line_count", "missing_customers", "missing_products"
    )


def quarantine(feed: Feed, quarantine_dir: str) -> DataFrame:
    """Write rejected rows by batch for the sender to fix, and return all rows in `quarantine_dir`.

    Previous output for these batches is overwritten, so a corrected batch has no quarantined rows.
    Rows are stored as Parquet because CSV would lose the distinction between empty strings and nulls.
    """
    rejected = rejected_rows(feed.rows()).withColumn("dt", parse_field("dt"))
    spark = rejected.sparkSession
    with layout_errors():
        StagedTable(spark, quarantine_dir, rejected.schema).write(
            rejected, feed.batch_dates()
        )
    return spark.read.schema(REJECTED_ROW_SCHEMA).parquet(
        quarantine_dir, recursiveFileLookup=True
    )
