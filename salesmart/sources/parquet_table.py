"""A versioned Parquet table with atomic writes.

Spark cannot overwrite a folder that it is reading, and an interrupted overwrite loses data. Each write
therefore creates new folders and then commits a small numbered manifest that lists the table's current
folders. Readers use the latest manifest, so they never see a partial write.

Upserts are merge-on-read and write only the changed rows. Updates to existing keys are stored separately as
corrections. A read returns the base rows without the corrected keys, plus the latest correction for each of
those keys. `compact` merges the corrections into the base data. Files are never deleted.
"""

import json
import uuid
from calendar import monthrange
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, to_date, when
from pyspark.sql.types import StructType

from salesmart import schemas
from salesmart.files import Folder
from salesmart.functions.dates import isin_dates, in_date_ranges
from salesmart.operators import merge
from salesmart.operators.calendar import EPOCH, distinct_dates
from salesmart.operators.conform import conform_to_schema
from salesmart.operators.joins import fits_broadcast, with_accurate_size
from salesmart.operators.ranking import max_row_per_group
from salesmart.schemas import BIGINT, DATE, TEXT
from salesmart.session import create_literal_df, scratch_scope

Period = Literal["month", "day"]

# Internal column, hidden from readers: the table version that the row's write was based on.
_REVISION_COLUMN = "revision"
# The partition that holds a write's corrections, alongside its date partitions.
_CORRECTIONS = "corrections"


def _parse_partition_date(folder: str) -> date:
    return date.fromisoformat(folder.rpartition("=")[2])


def _last_day_of_month(day: date) -> date:
    return day.replace(day=monthrange(day.year, day.month)[1])


@dataclass(frozen=True)
class _Version:
    period: Period
    number: int = 0
    # Partition folders relative to the table path, each ending in `period=YYYY-MM-DD`.
    folders: list[str] = field(default_factory=list)
    # Folders that hold updates to existing keys.
    corrections: list[str] = field(default_factory=list)
    # The path of pre-existing Parquet data, and the partitions that are no longer read from it.
    adopted: str | None = None
    superseded: list[str] = field(default_factory=list)
    # The ID of the last micro-batch appended by each stream.
    appended: dict[str, int] = field(default_factory=dict)

    def adding(
        self, folders: list[str], instead_of: Collection[date] = ()
    ) -> "_Version":
        """Return a copy with `folders` added and the existing data of the `instead_of` partitions dropped."""
        base_folders = [
            folder
            for folder in self.folders
            if _parse_partition_date(folder) not in instead_of
        ]
        base_folders += [
            folder for folder in folders if not folder.endswith(_CORRECTIONS)
        ]
        corrections = self.corrections + [
            folder for folder in folders if folder.endswith(_CORRECTIONS)
        ]
        superseded = (
            sorted({*self.superseded, *map(str, instead_of)}) if self.adopted else []
        )
        return replace(
            self, folders=base_folders, corrections=corrections, superseded=superseded
        )


class ParquetTable:
    """A table partitioned by the month or day of `date_column`. It reads as empty until the first write.

    Only one writer at a time is supported. A write fails if a concurrent write commits first.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        date_column: str,
        key: str | None = None,
        period: Period = "month",
    ):
        """`period` only applies to a new table. An existing table keeps its original partition granularity."""
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self.date_column = date_column
        self.key = key
        self._unwritten = _Version(period)
        self._versions = Folder(spark, f"{self.path}/_versions")

    def adopt(self, parquet_path: str) -> None:
        """Initialize the table from existing Parquet data without copying it. That data is never modified."""
        if self._current().number:
            raise FileExistsError(f"{self.path} already holds a table")
        self._publish(replace(self._unwritten, adopted=str(parquet_path)))

    def read(self, dates: Sequence[date] | None = None) -> DataFrame:
        """Read the current version, optionally filtered to `dates`. Later writes do not affect the result."""
        version = self._current()
        if dates is None:
            return self._scan(version)
        return self._scan(version, self._periods(version, dates)).filter(
            isin_dates(self.date_column, dates)
        )

    def overwrite(self, df: DataFrame) -> None:
        self._commit(
            replace(self._current(), folders=[], corrections=[], adopted=None), df
        )

    def append(self, df: DataFrame) -> None:
        self._commit(self._current(), df)

    def append_once(self, df: DataFrame, stream_id: str, batch_id: int) -> None:
        """Append a micro-batch idempotently, skipping it if it was already committed before a stream restart."""
        base = self._current()
        if base.appended.get(stream_id, -1) < batch_id:
            self._commit(
                replace(base, appended=base.appended | {stream_id: batch_id}), df
            )

    def insert_absent(self, df: DataFrame) -> None:
        base = self._current()
        self._commit(base, merge.find_new_rows(self._scan(base), df, self.key))

    def upsert(
        self,
        changes: DataFrame,
        keep: Sequence[str] = (),
        is_stored: Column | None = None,
    ) -> int:
        """Apply `merge.upsert` and return the number of rows inserted or updated. Only those rows are written.

        Keys are looked up in all partitions, since an update can move a row to another date. A caller that has
        already done the lookup and preserved the `keep` columns can pass `is_stored` to skip it.
        """
        base = self._current()
        # A load's new rows span few months, so the join tasks can write them without another shuffle.
        rebalance = is_stored is not None or base.period == "day"
        with scratch_scope():
            if is_stored is None:
                target, is_stored = self._scan(base).withColumn(
                    "_stored", lit(True)
                ), col("_stored")
                source = conform_to_schema(changes, self.schema).withColumn(
                    "_stored", lit(False)
                )
                changes = merge.preserve_target_values(
                    target, source, self.key, [*keep, "_stored"]
                )
            folders = self._write(base, changes, rebalance, is_correction=is_stored)
        self._publish(base.adding(folders))
        return self._read_folders(folders, self.schema).count()

    def update(self, changes: DataFrame) -> None:
        base = self._current()
        matched = (
            self._scan(base)
            .drop(*(name for name in changes.columns if name != self.key))
            .join(changes, self.key)
        )
        self._publish(base.adding(self._write(base, matched, is_correction=lit(True))))

    def replace_dates(self, df: DataFrame, dates: Sequence[date]) -> None:
        self.compact()
        base = self._current()
        periods = self._periods(base, dates)
        target = self._scan(base, periods)
        self._commit(
            base,
            merge.replace_dates(
                target, conform_to_schema(df, self.schema), self.date_column, dates
            ),
            periods,
        )

    def compact(self) -> None:
        """Merge corrections into the affected partitions to speed up reads. The table's contents do not change."""
        base = self._current()
        if not base.corrections:
            return
        with scratch_scope():
            keys = with_accurate_size(self._corrected_keys(base))
            stale_rows = self._uncorrected(base).join(keys, self.key, "semi")
            periods = set(distinct_dates(stale_rows, expr(self._period_start(base))))
            unchanged_rows = merge.find_new_rows(
                keys, self._uncorrected(base, periods), self.key
            )
            # If the keys are small enough to broadcast, the existing rows are rewritten without a shuffle.
            folders = self._write(base, unchanged_rows, gather=not fits_broadcast(keys))
        folders += self._write(base, self._latest_corrections(base))
        self._publish(replace(base, corrections=[]).adding(folders, instead_of=periods))

    def unused_folders(self) -> list[str]:
        """List the folders that the current version does not reference, for retention cleanup.

        The result includes the folders of any write that is still in progress.
        """
        write_dirs = Folder(self.spark, self.path).names("write-")
        all_folders = {
            folder for write_dir in write_dirs for folder in self._folders_of(write_dir)
        }
        version = self._current()
        return sorted(
            f"{self.path}/{folder}"
            for folder in all_folders - {*version.folders, *version.corrections}
        )

    def _period_start(self, version: _Version) -> str:
        """Return SQL for the start date of a row's partition. Null dates go to the `EPOCH` partition."""
        start = (
            f"trunc({self.date_column}, 'month')"
            if version.period == "month"
            else f"date({self.date_column})"
        )
        return f"coalesce({start}, DATE'{EPOCH}')"

    @staticmethod
    def _periods(version: _Version, dates: Sequence[date]) -> set[date]:
        return {
            day.replace(day=1) if version.period == "month" else day for day in dates
        }

    def _current(self) -> _Version:
        latest_manifest = self._versions.last_name("version-")
        return (
            _Version(**json.loads(self._versions.read_text(latest_manifest)))
            if latest_manifest
            else self._unwritten
        )

    def _scan(self, version: _Version, periods: set[date] | None = None) -> DataFrame:
        """Read a version with its corrections applied, optionally limited to the partitions in `periods`."""
        df = self._uncorrected(version, periods)
        if not version.corrections:
            return df
        latest = self._latest_corrections(version)
        if periods is not None:
            latest = latest.filter(self._in_periods(version, periods))
        return (
            merge.find_new_rows(self._corrected_keys(version), df, self.key)
            .unionByName(latest)
            .select(df.columns)
        )

    def _uncorrected(
        self, version: _Version, periods: set[date] | None = None
    ) -> DataFrame:
        folders = [
            name
            for name in version.folders
            if periods is None or _parse_partition_date(name) in periods
        ]
        df = self._read_folders(folders, self.schema)
        if version.adopted is None:
            return df
        superseded = set(map(date.fromisoformat, version.superseded))
        if periods is None:
            predicate = ~self._in_periods(version, superseded)
        else:
            predicate = self._in_periods(version, periods - superseded)
        return df.unionByName(
            self.spark.read.schema(self.schema)
            .parquet(version.adopted)
            .filter(predicate)
        )

    def _corrected_keys(self, version: _Version) -> DataFrame:
        return self._read_folders(version.corrections, self.schema).select(self.key)

    def _latest_corrections(self, version: _Version) -> DataFrame:
        df = self._read_folders(
            version.corrections,
            schemas.schema(self.schema, **{_REVISION_COLUMN: BIGINT}),
        )
        # Keys are unique within a write, so a single corrections folder needs no deduplication.
        return (
            max_row_per_group(df, [self.key], [_REVISION_COLUMN])
            if version.corrections[1:]
            else df
        ).drop(_REVISION_COLUMN)

    def _in_periods(self, version: _Version, periods: Collection[date]) -> Column:
        """Build a never-null filter for `periods`. It uses the date column directly to allow predicate pushdown."""
        date_ranges = [
            (start, _last_day_of_month(start) if version.period == "month" else start)
            for start in periods
        ]
        in_range = in_date_ranges(self.date_column, date_ranges)
        return (
            in_range | isnull(self.date_column)
            if EPOCH in periods
            else in_range & isnotnull(self.date_column)
        )

    def _read_folders(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )

    def _folders_of(self, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{name}"
            for name in Folder(self.spark, f"{self.path}/{write_dir}").names("period=")
        ]

    def _write(
        self,
        version: _Version,
        df: DataFrame,
        gather: bool = True,
        is_correction: Column | None = None,
    ) -> list[str]:
        """Write `df` to new, uncommitted folders and return their relative paths.

        `gather` rebalances the rows by day to avoid a small file for every task and partition.
        Adaptive query execution splits a large day across tasks as needed. Files are sorted by key,
        so that a lookup can skip most Parquet pages.
        """
        write_dir = f"write-{uuid.uuid4().hex}"
        partition_cols = {
            "period": expr(f"string({self._period_start(version)})"),
            "_day": to_date(self.date_column),
        }
        if is_correction is not None:
            partition_cols["period"] = when(is_correction, _CORRECTIONS).otherwise(
                partition_cols["period"]
            )
            partition_cols["_day"] = when(~is_correction, partition_cols["_day"])
        output_df = df.withColumns(
            partition_cols | {_REVISION_COLUMN: lit(version.number)}
        )
        output_df = conform_to_schema(
            output_df,
            schemas.schema(
                self.schema, **{_REVISION_COLUMN: BIGINT}, period=TEXT, _day=DATE
            ),
        )
        rebalanced_df = (
            output_df.hint("rebalance", "_day") if gather else output_df
        ).drop("_day")
        sorted_df = (
            rebalanced_df.sortWithinPartitions("period", self.key)
            if self.key
            else rebalanced_df
        )
        sorted_df.write.partitionBy("period").parquet(f"{self.path}/{write_dir}")
        return self._folders_of(write_dir)

    def _commit(
        self, base: _Version, df: DataFrame, instead_of: Collection[date] = ()
    ) -> None:
        """Atomically add `df` to `base` and drop the existing data of the `instead_of` partitions."""
        self._publish(
            base.adding(
                self._write(base, conform_to_schema(df, self.schema)), instead_of
            )
        )

    def _publish(self, pending: _Version) -> None:
        version = replace(pending, number=pending.number + 1)
        self._versions.publish_text(
            f"version-{version.number:012d}.json", json.dumps(asdict(version), indent=1)
        )
