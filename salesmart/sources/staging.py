"""Parquet staging area for transformed batches, so that a load can be rerun without repeating the transform."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date
from pyspark.sql.types import StructType

from salesmart.files import Folder
from salesmart.schemas import (
    BATCH_LINE_SCHEMA,
    BATCH_SUMMARY_SCHEMA,
    DATE,
    TEXT,
    schema,
)
from salesmart.session import create_literal_df
from salesmart.sources.dated_folders import create_partition_overwrite_writer


class StagedTable:
    """Parquet files under `path/dt=YYYY-MM-DD`, one folder per batch."""

    def __init__(self, spark: SparkSession, path: str, default_schema: StructType):
        self.spark = spark
        self.path = path
        self._usual_schema = default_schema

    def folder(self, dt: date) -> str:
        return f"{self.path}/dt={dt}"

    def dates(self) -> list[date]:
        """Return the staged batch dates in ascending order, including empty batches."""
        return [
            date.fromisoformat(name.removeprefix("dt="))
            for name in Folder(self.spark, self.path).names("dt=")
        ]

    def write(self, df: DataFrame, dates: Sequence[date]) -> None:
        """Overwrite the partitions for `dates` with `df`, leaving other partitions unchanged.

        An empty batch is written as an empty file. This clears its previously staged data and
        distinguishes it from a batch that was never staged.
        """
        previous_files = {dt: self._last_file(dt) for dt in dates}
        create_partition_overwrite_writer(
            df.selectExpr(*self._usual_schema.names), gather=len(dates) > 1
        ).parquet(self.path)
        # File names are unique per write, so an unchanged name means the partition received no rows.
        for dt in dates:
            if self._last_file(dt) == previous_files[dt]:
                empty_df = df.selectExpr(*self._usual_schema.names).drop("dt").limit(0)
                empty_df.write.mode("overwrite").parquet(self.folder(dt))

    def read(self, dates: Sequence[date] | None = None) -> DataFrame:
        """Read the given batches (default: all) with their staged types. Only their partitions' files are listed."""
        staged_dates = self.dates()
        requested_dates = staged_dates if dates is None else dates
        missing_dates = sorted(set(requested_dates) - set(staged_dates))
        if missing_dates:
            raise FileNotFoundError(
                f"Nothing is staged at {self.folder(missing_dates[0])}"
            )
        if not requested_dates:
            return create_literal_df(self.spark, [], self._usual_schema)
        df = self.spark.read.option("basePath", self.path).parquet(
            *map(self.folder, requested_dates)
        )
        return df.withColumn("dt", to_date("dt"))

    def line_counts(self, dates: Sequence[date]) -> DataFrame:
        """Count lines by `dt` and `etl_run_id`. Missing and corrupt batches are skipped; the load reports them."""
        read_schema = schema(etl_run_id=TEXT, dt=DATE)
        folders = [self.folder(dt) for dt in self.dates() if dt in dates]
        reader = self.spark.read.schema(read_schema).options(
            basePath=self.path, ignoreCorruptFiles=True
        )
        run_ids = (
            reader.parquet(*folders)
            if folders
            else create_literal_df(self.spark, [], read_schema)
        )
        return run_ids.groupBy("dt", "etl_run_id").count()

    def _last_file(self, dt: date) -> str | None:
        return Folder(self.spark, self.folder(dt)).last_name("part-")


class StagingArea:
    """The staged fact lines and summaries under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.fact = StagedTable(spark, f"{root}/fact", BATCH_LINE_SCHEMA)
        self.summary = StagedTable(spark, f"{root}/summary", BATCH_SUMMARY_SCHEMA)


@dataclass(frozen=True)
class StagedBatch:
    """The location of one staged batch, for downstream steps."""

    area: StagingArea
    dt: date

    @property
    def fact_path(self) -> str:
        return self.area.fact.folder(self.dt)

    @property
    def summary_path(self) -> str:
        return self.area.summary.folder(self.dt)

    def fact(self) -> DataFrame:
        return self.area.fact.read([self.dt]).drop("dt")
