"""The order feed: CSV files with a header, in folders named `dt=YYYY-MM-DD` after their batch.

Every reader returns raw rows: the eight feed fields as text, and the `source_path` they came from.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif

from salesmart.files import Folder, escape_glob
from salesmart.functions.parsing import batch_date, batch_folder_name, batch_name
from salesmart.operators.partitioning import repartition_skewed
from salesmart.schemas import FEED_COLUMNS
from salesmart.sources.csv_files import (
    SOURCE_PATH_EXPR,
    parse_and_validate_records,
    read_records,
    split_files_into_records,
)
from salesmart.sources.dated_folders import create_partition_overwrite_writer

log = logging.getLogger(__name__)

# RFC 4180: quotes are escaped by doubling, and backslashes and leading or trailing spaces are preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Limit the file size: output may contain multiline fields, and a task must read such a file whole.
_ROWS_PER_FILE = 250_000

# Extra column in unpacked files that records each row's original source path.
ORIGIN_COLUMN = "delivered_as"
DELIVERED_PATH_EXPR = f"coalesce({ORIGIN_COLUMN}, '') AS source_path"


def _in_batches(dates: Sequence[date] | None) -> Column:
    if dates is None:
        return lit(True)
    return batch_folder_name(col("source_path")).isin(
        [day.isoformat() for day in dates]
    )


class Feed(ABC):
    """Storage-independent interface to delivered order files."""

    @abstractmethod
    def files(self) -> DataFrame:
        """Return one `source_path` row per file."""

    @abstractmethod
    def rows(self, dates: Sequence[date] | None = None) -> DataFrame:
        """Return the raw rows for the given batch dates, or for all files if `dates` is None."""

    def batch_dates(
        self, first: date | None = None, last: date | None = None
    ) -> list[date]:
        """Return the batch dates that have files, in ascending order, optionally within an inclusive range.

        Logs a warning if any files have no valid batch date, since they would never be loaded.
        """
        batches = (
            self._dated_files()
            .groupBy("dt")
            .agg(count("*"), F.min("source_path"))
            .collect()
        )
        dates = []
        for dt, file_count, example in batches:
            if dt is None:
                log.warning(
                    "Skipping %d file(s) whose path has no usable batch date, such as %s",
                    file_count,
                    example,
                )
            elif (first or date.min) <= dt <= (last or date.max):
                dates.append(dt)
        return sorted(dates)

    def undated_files(self) -> DataFrame:
        """Return the `source_path` of each file without a valid batch date."""
        return self._dated_files().filter("dt IS NULL").drop("dt")

    def _dated_files(self) -> DataFrame:
        return self.files().withColumn("dt", batch_date(col("source_path")))


class ArchivedFeed(Feed):
    """A feed backed by a single table of archived raw rows."""

    def __init__(self, raw_df: DataFrame):
        self._raw = raw_df

    def files(self) -> DataFrame:
        return self._raw.select("source_path").distinct()

    def rows(self, dates: Sequence[date] | None = None) -> DataFrame:
        return self._raw.filter(_in_batches(dates))

    def unpack(self, root: str, dates: Sequence[date] | None = None) -> None:
        """Export the archive as CSV files that jobs can replay with `line_breaks` enabled.

        Each row is written to the `dt=` partition in its source path, or to `dt=unknown` if there is none.
        The original path may be invalid on this file system, so it is stored in an extra column. Every date
        in `dates` gets a directory, with a header-only file if it has no rows. The files are gzipped, since
        they are read whole and do not need to be splittable.
        """
        partition_value = coalesce(
            nullif(batch_folder_name(col(ORIGIN_COLUMN)), lit("")), lit("unknown")
        )
        raw_df = self.rows(dates).withColumnRenamed("source_path", ORIGIN_COLUMN)
        for day in dates or ():
            write_batch(raw_df.limit(0), root, day)
        _write_csv(raw_df.withColumn("dt", partition_value), root, "gzip")


class CsvFeed(Feed):
    """A feed backed by a CSV file or a directory tree of CSV files. Column order may vary between files.

    Each line is one record unless `line_breaks` is set to allow multiline quoted fields. Blank lines and
    repeated headers are skipped. Any `extra_columns` are also returned, and all other columns are ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        extra_columns: Sequence[str] = (),
        line_breaks: bool = False,
    ):
        self.spark = spark
        self.root = str(root)
        self._columns = (*FEED_COLUMNS, *extra_columns)
        self._line_breaks = line_breaks

    def files(self) -> DataFrame:
        files_df = self.spark.read.load(
            self.root, format="binaryFile", recursiveFileLookup=True
        )
        return files_df.selectExpr(SOURCE_PATH_EXPR)

    def rows(self, dates: Sequence[date] | None = None) -> DataFrame:
        return parse_and_validate_records(
            self.records(dates), self._columns, self._line_breaks
        )

    def records(self, dates: Sequence[date] | None = None) -> DataFrame:
        """Return unparsed records with their header metadata, for the given batch dates or for all files."""
        return read_records(
            self.spark,
            self._paths(dates),
            self._columns,
            self._line_breaks,
            _in_batches(dates),
        )

    def stream(self, files_per_trigger: int = 10_000) -> DataFrame:
        """Return the raw rows as a streaming DataFrame that picks up new files. Each file is read whole by one task."""
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_trigger)
        files_df = reader.text(
            self.root, wholetext=True, recursiveFileLookup=True
        ).selectExpr("value", SOURCE_PATH_EXPR)
        records_df = split_files_into_records(
            files_df, self._columns, self._line_breaks
        )
        return parse_and_validate_records(records_df, self._columns, self._line_breaks)

    def _paths(self, dates: Sequence[date] | None) -> list[str]:
        """Return the paths to list for `dates`, pruning top-level entries that belong to other batches."""
        if dates is None or batch_name(self.root) is not None:
            return [self.root]
        names = [
            name
            for name in Folder(self.spark, self.root).names("")
            if not name.startswith(("_", "."))
        ]
        selected_names = [
            name
            for name in names
            if batch_name(name) in {None, *map(date.isoformat, dates)}
        ]
        if len(selected_names) in (0, len(names)):
            return [self.root]
        return [f"{self.root}/{escape_glob(name)}" for name in selected_names]


def _write_csv(df: DataFrame, root: str, compression: str = "none") -> None:
    """Write `df` as CSV partitioned by `dt`.

    Each task sorts all its rows by `dt` before writing, so tasks are sized to about one output file.
    """
    writer = create_partition_overwrite_writer(
        repartition_skewed(df, "dt", _ROWS_PER_FILE), gather=False
    )
    writer.options(**CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(
        root, compression=compression
    )


def write_feed(lines_df: DataFrame, root: str) -> None:
    """Write order lines as a feed with one batch per order date, overwriting the partitions for those dates.

    Line breaks within fields are preserved, so read the output with `line_breaks` enabled.
    """
    _write_csv(lines_df.selectExpr(*FEED_COLUMNS, "order_date AS dt"), root)


def write_batch(df: DataFrame, root: str, dt: date, compression: str = "none") -> None:
    """Overwrite one batch's partition without a shuffle. An empty DataFrame produces a header-only file."""
    writer = df.write.mode("overwrite").options(
        **CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE
    )
    writer.csv(f"{root}/dt={dt}", compression=compression)
