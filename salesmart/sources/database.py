"""JDBC access to relational database tables.

Rows are transferred directly between the executors and the database. Each change is first written in
parallel to a dedicated staging table, then applied with standard SQL in a single transaction.
"""

import heapq
import logging
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import date
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesmart.functions.dates import isin_dates
from salesmart.operators.conform import conform_to_schema
from salesmart.schemas import BIGINT, TEXT
from salesmart.session import create_literal_df, materialize, scratch_scope

log = logging.getLogger(__name__)

# SQLSTATE codes for "table not found" in PostgreSQL, Derby (including "schema not found") and X/Open.
_TABLE_NOT_FOUND_SQLSTATES = ("42P01", "42X05", "42Y07", "42S02")
_TABLE_NAME_PATTERN = re.compile(r"([A-Za-z_]\w*\.)?[A-Za-z_]\w*", re.ASCII)
_MAX_WRITE_ATTEMPTS = 3
_JDBC_REGISTRY = "org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry"


class ReplaceResult(NamedTuple):
    deleted: int
    inserted: int


@dataclass(frozen=True)
class Database:
    """Connection settings. `properties` such as `user`, `password` and `driver` are passed to JDBC unchanged.

    `connections` caps the concurrent connections per read or write, regardless of cluster size.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    rows_per_round_trip: int = 10_000

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an embedded in-memory Derby database. It needs no server and is only suitable for local mode."""
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.Writer.nullWriter"
        )
        # Derby serializes inserts into a table, so additional connections would only block each other.
        return cls(
            spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=2
        )

    @property
    def is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    @contextmanager
    def connect(self) -> Iterator:
        java = self.spark._jvm.java
        if "driver" in self.properties:
            # A driver from `spark.jars` is not visible to DriverManager until Spark has registered it.
            getattr(self.spark._jvm, _JDBC_REGISTRY).register(self.properties["driver"])
        jdbc_properties = java.util.Properties()
        for name, value in self.properties.items():
            jdbc_properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, jdbc_properties)
        ) as connection:
            yield connection

    def transact(self, *statements: str) -> list[int]:
        """Execute the statements in a single transaction and return the affected row count of each."""
        with self.connect() as connection:
            connection.setAutoCommit(False)
            try:
                row_counts = [
                    connection.createStatement().executeLargeUpdate(sql)
                    for sql in statements
                ]
                connection.commit()
            except BaseException:
                connection.rollback()
                raise
        return row_counts

    def texts(self, query: str) -> list[list[str | None]]:
        """Run a query and return its rows with values as strings. Intended for small aggregate results."""
        with self.connect() as connection:
            result = connection.createStatement().executeQuery(query)
            rows = []
            while result.next():
                rows.append(
                    [
                        result.getString(index + 1)
                        for index in range(result.getMetaData().getColumnCount())
                    ]
                )
            return rows

    def numbers(self, query: str) -> list[int]:
        """Run a single-row aggregate query and return its values as integers, with 0 for null."""
        return [int(value or 0) for value in self.texts(query)[0]]

    def has_table(self, name: str) -> bool:
        try:
            self.numbers(f"SELECT COUNT(*) FROM {name} WHERE 1 = 0")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() in _TABLE_NOT_FOUND_SQLSTATES:
                return False
            raise
        return True

    def renaming(self, table: str, new_name: str) -> str:
        """Build the dialect-specific SQL to rename a table within its schema, since there is no standard syntax."""
        unqualified_name = new_name.rpartition(".")[2]
        if self.is_derby:
            return f"RENAME TABLE {table} TO {unqualified_name}"
        return f"ALTER TABLE {table} RENAME TO {unqualified_name}"


def _format_column_list(columns: Sequence[str], prefix: str = "") -> str:
    return ", ".join(f'{prefix}"{name}"' for name in columns)


class DatabaseTable:
    """A database table with the same write operations as `ParquetTable`. Any write creates it if it is missing."""

    def __init__(
        self,
        database: Database,
        name: str,
        schema: StructType,
        date_column: str | None = None,
        key: str | None = None,
        missing_ok: bool = False,
    ):
        """With `missing_ok`, reading a missing table returns an empty DataFrame instead of raising."""
        if not _TABLE_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"{name!r} is not a plain table name")
        self.database = database
        self.spark = database.spark
        self.name = name
        self.schema = schema
        self.date_column = date_column
        self.key = key
        self._missing_ok = missing_ok

    def read(self, dates: Sequence[date] | None = None) -> DataFrame:
        """Read the table in parallel, partitioned by key or date range. Spark prunes unused columns."""
        database = self.database
        if self._missing_ok and not database.has_table(self.name):
            return create_literal_df(self.spark, [], self.schema)
        options = {
            "fetchsize": str(database.rows_per_round_trip),
            "preferTimestampNTZ": "true",
            # Disable predicate pushdown for Derby, which cannot compare CLOB columns.
            "pushDownPredicate": str(not database.is_derby),
        }
        date_filter = "1 = 1" if dates is None else self._among(dates)
        predicates = [
            f"({key_range}) AND {date_filter}"
            for key_range in self._key_ranges(date_filter)
        ]
        df = self.spark.read.jdbc(
            database.url,
            self.name,
            predicates=predicates,
            properties=options | database.properties,
        )
        # Externally owned tables, such as customers, only need to have the columns that are actually used.
        return conform_to_schema(
            df,
            StructType([column for column in self.schema if column.name in df.columns]),
        )

    def overwrite(self, df: DataFrame) -> None:
        self._insert(df, after=[f"DELETE FROM {self.name}"])

    def append(self, df: DataFrame) -> None:
        self._insert(df)

    def insert_absent(self, df: DataFrame) -> None:
        self._merge(conform_to_schema(df, self.schema), update=(), insert=True)

    def upsert(
        self,
        changes_df: DataFrame,
        keep: Sequence[str] = (),
        is_stored: Column | None = None,
    ) -> int:
        """Upsert by key, preserving the `keep` columns of existing rows, and return the affected row count.

        `is_stored` is ignored because the database matches the keys itself.
        """
        update_cols = [
            name for name in self.schema.names if name not in (self.key, *keep)
        ]
        return self._merge(
            conform_to_schema(changes_df, self.schema), update=update_cols, insert=True
        )

    def update(self, changes_df: DataFrame) -> None:
        self._merge(
            changes_df,
            update=[name for name in changes_df.columns if name != self.key],
            insert=False,
        )

    def replace_dates(self, df: DataFrame, dates: Sequence[date]) -> ReplaceResult:
        """Atomically replace all stored rows for `dates` with the rows of `df` for those dates."""
        delete_sql = f"DELETE FROM {self.name} WHERE {self._among(dates)}"
        with self._staged(
            conform_to_schema(df, self.schema).filter(
                isin_dates(self.date_column, dates)
            )
        ) as staging_table:
            row_counts = self.database.transact(
                delete_sql, self._insert_from(staging_table)
            )
        log.info("%s: deleted %d and inserted %d rows", self.name, *row_counts)
        return ReplaceResult(*row_counts)

    def compact(self) -> None:
        """No-op: the database updates rows in place, so there is nothing to compact."""

    def _among(self, dates: Sequence[date]) -> str:
        date_literals = ", ".join(f"CAST('{day}' AS DATE)" for day in dates)
        return f'"{self.date_column}" IN ({date_literals})' if dates else "1 = 0"

    def _insert(self, df: DataFrame, after: Sequence[str] = ()) -> None:
        df = conform_to_schema(df, self.schema)
        if not self.database.has_table(self.name):
            self._create(df)
            return
        with self._side_table(df) as staging_table:
            self.database.transact(*after, self._insert_from(staging_table))

    def _insert_from(self, staging_table: str) -> str:
        columns = _format_column_list(self.schema.names)
        return (
            f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging_table}"
        )

    def _merge(self, changes_df: DataFrame, update: Sequence[str], insert: bool) -> int:
        clauses = []
        if update:
            assignments = ", ".join(f'"{name}" = s."{name}"' for name in update)
            clauses.append(f"WHEN MATCHED THEN UPDATE SET {assignments}")
        if insert:
            columns = changes_df.columns
            clauses.append(
                f"WHEN NOT MATCHED THEN INSERT ({_format_column_list(columns)}) VALUES ({_format_column_list(columns, 's.')})"
            )
        with self._staged(changes_df) as staging_table:
            (row_count,) = self.database.transact(
                f'MERGE INTO {self.name} t USING {staging_table} s ON t."{self.key}" = s."{self.key}" {" ".join(clauses)}'
            )
        log.info("%s: inserted or updated %d rows", self.name, row_count)
        return row_count

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Create the target table if it is missing, then stage `df` with `_side_table`."""
        if not self.database.has_table(self.name):
            self._create(create_literal_df(self.spark, [], self.schema))
        with self._side_table(df) as staging_table:
            yield staging_table

    @contextmanager
    def _side_table(self, df: DataFrame) -> Iterator[str]:
        """Write `df` to a staging table in the target's schema and yield its name. Drop it on exit, even on error."""
        namespace, dot, _ = self.name.rpartition(".")
        staging_table = f"{namespace}{dot}stage_{uuid.uuid4().hex}"
        try:
            with scratch_scope():
                self._fill_new_table(staging_table, df)
            yield staging_table
        finally:
            if self.database.has_table(staging_table):
                self.database.transact(f"DROP TABLE {staging_table}")

    def _create(self, df: DataFrame) -> None:
        """Create the table by renaming a fully loaded staging table, so a failure cannot leave it partially loaded."""
        with self._side_table(df) as staging_table:
            index_ddl = (
                [
                    f'CREATE UNIQUE INDEX key_{uuid.uuid4().hex} ON {staging_table} ("{self.key}")'
                ]
                if self.key
                else []
            )
            self.database.transact(
                *index_ddl, self.database.renaming(staging_table, self.name)
            )

    def _fill_new_table(self, name: str, df: DataFrame) -> None:
        """Create a table containing each row of `df` exactly once.

        Tasks commit independently, so a task that fails just after committing writes duplicates when
        retried. A row count check detects this, and the table is then rewritten.
        """
        database = self.database
        options = {"batchsize": database.rows_per_round_trip}
        if self.key and self.schema[self.key].dataType == TEXT:
            # Some databases cannot compare or index unbounded text types such as CLOB.
            options["createTableColumnTypes"] = f"{self.key} VARCHAR(255)"
        # Materialize with full cluster parallelism before repartitioning to fit the connection limit.
        df = materialize(df)
        row_count = df.count()
        repartitioned_df = df.repartition(
            min(database.connections, row_count // database.rows_per_round_trip + 1)
        )
        for attempt in range(_MAX_WRITE_ATTEMPTS):
            mode = "overwrite" if attempt else "error"
            repartitioned_df.write.options(**options).jdbc(
                database.url, name, mode, database.properties
            )
            if database.numbers(f"SELECT COUNT(*) FROM {name}") == [row_count]:
                return
        raise RuntimeError(f"Retried tasks kept writing rows twice to {name}")

    def _key_ranges(self, date_filter: str) -> list[str]:
        """Return predicates that split the rows matching `date_filter` into disjoint partitions of similar size.

        A fixed stride between the minimum and maximum ID would cause heavy skew when IDs are clustered.
        Instead, the range with the most rows is repeatedly bisected, using row counts from the database.
        """
        if self.key is None or self.schema[self.key].dataType != BIGINT:
            return self._date_ranges(date_filter) if self.date_column else ["1 = 1"]
        key = f'"{self.key}"'

        def get_range_stats(predicate: str) -> tuple[int, int, int]:
            query = f"SELECT COUNT({key}), MIN({key}), MAX({key}) FROM {self.name} WHERE {predicate} AND {date_filter}"
            count, low, high = self.database.numbers(query)
            return -count, low, high

        range_heap = [get_range_stats("1 = 1")]
        while len(range_heap) < self.database.connections:
            negated_count, low, high = range_heap[0]
            if -negated_count <= self.database.rows_per_round_trip or low == high:
                break
            midpoint = (low + high) // 2
            heapq.heapreplace(
                range_heap, get_range_stats(f"{key} BETWEEN {low} AND {midpoint}")
            )
            heapq.heappush(
                range_heap, get_range_stats(f"{key} BETWEEN {midpoint + 1} AND {high}")
            )

        return _build_range_predicates(key, sorted(low for _, low, _ in range_heap)[1:])

    def _date_ranges(self, date_filter: str) -> list[str]:
        """Return partition predicates split on date boundaries, for tables without a numeric key."""
        column = f'"{self.date_column}"'
        query = f"SELECT {column}, COUNT(*) FROM {self.name} WHERE {column} IS NOT NULL AND {date_filter} GROUP BY {column}"
        counts = sorted((day, int(count)) for day, count in self.database.texts(query))
        target_rows = max(
            sum(count for _, count in counts) / self.database.connections,
            self.database.rows_per_round_trip,
        )
        bounds, partition_rows = [], 0
        for day, count in counts:
            if partition_rows >= target_rows:
                bounds = [*bounds, f"CAST('{day}' AS DATE)"]
                partition_rows = 0
            partition_rows += count
        return _build_range_predicates(column, bounds)


def _build_range_predicates(column: str, bounds: Sequence[object]) -> list[str]:
    """Build range predicates from ascending SQL boundary values. Every row matches exactly one predicate."""
    if not bounds:
        return ["1 = 1"]
    inner_ranges = [
        f"{column} >= {low} AND {column} < {high}"
        for low, high in zip(bounds, bounds[1:])
    ]
    return [
        f"{column} < {bounds[0]} OR {column} IS NULL",
        *inner_ranges,
        f"{column} >= {bounds[-1]}",
    ]
