"""The warehouse tables (fact, daily summary and run log), backed by Parquet or a database."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession

from salesmart.schemas import FACT_SCHEMA, RUN_LOG_SCHEMA, SUMMARY_SCHEMA
from salesmart.sources.database import Database, DatabaseTable
from salesmart.sources.parquet_table import ParquetTable, Period

FACT_TABLE = "fact_order_items"
SUMMARY_TABLE = "daily_category_sales"
RUN_LOG_TABLE = "etl_run_log"


class Table(Protocol):
    """The table interface used by jobs. Every write is atomic.

    A table reads as empty until the first write. Writes follow the corresponding functions in `operators.merge`.
    """

    spark: SparkSession

    def read(self, dates: Sequence[date] | None = None) -> DataFrame: ...

    def overwrite(self, df: DataFrame) -> None: ...

    def append(self, df: DataFrame) -> None: ...

    def insert_absent(self, df: DataFrame) -> None: ...

    def upsert(
        self,
        changes: DataFrame,
        keep: Sequence[str] = (),
        is_stored: Column | None = None,
    ) -> int: ...

    def update(self, changes: DataFrame) -> None: ...

    def replace_dates(self, df: DataFrame, dates: Sequence[date]) -> object: ...

    def compact(self) -> None: ...


@dataclass(frozen=True)
class Warehouse:
    fact: Table
    summary: Table
    run_log: Table

    @classmethod
    def in_folder(
        cls, spark: SparkSession, root: str, fact_period: Period = "month"
    ) -> "Warehouse":
        """Open a Parquet warehouse. Compaction rewrites whole partitions, so partition very large fact tables by day."""
        return cls(
            ParquetTable(
                spark,
                f"{root}/{FACT_TABLE}",
                FACT_SCHEMA,
                "order_date",
                "order_item_id",
                fact_period,
            ),
            ParquetTable(
                spark, f"{root}/{SUMMARY_TABLE}", SUMMARY_SCHEMA, "summary_date"
            ),
            ParquetTable(
                spark,
                f"{root}/{RUN_LOG_TABLE}",
                RUN_LOG_SCHEMA,
                "execution_date",
                "run_id",
            ),
        )

    @classmethod
    def in_database(
        cls,
        database: Database,
        fact: str = FACT_TABLE,
        summary: str = SUMMARY_TABLE,
        run_log: str = RUN_LOG_TABLE,
    ) -> "Warehouse":
        return cls(
            DatabaseTable(
                database,
                fact,
                FACT_SCHEMA,
                "order_date",
                "order_item_id",
                missing_ok=True,
            ),
            DatabaseTable(
                database, summary, SUMMARY_SCHEMA, "summary_date", missing_ok=True
            ),
            DatabaseTable(
                database,
                run_log,
                RUN_LOG_SCHEMA,
                "execution_date",
                "run_id",
                missing_ok=True,
            ),
        )

    def compact(self) -> None:
        """Compact the corrections written by loads to speed up reads. The tables' contents do not change."""
        for table in (self.fact, self.summary, self.run_log):
            table.compact()
