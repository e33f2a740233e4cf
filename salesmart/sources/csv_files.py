"""Single-pass CSV reader that resolves columns from each file's header, so column order may vary between files.

By default, each line is one record. A stray quote then affects only its own line, and large files are splittable.
In multiline mode, quoted fields may contain line breaks. Each file is then read whole by a single task,
and a malformed quote is an error.
"""

import re
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    format_string,
    isnotnull,
    raise_error,
    size,
    when,
)

from salesmart.files import escape_glob
from salesmart.functions import csv_text
from salesmart.operators.joins import lookup_join
from salesmart.schemas import TEXT, schema
from salesmart.session import create_literal_df

SOURCE_PATH_EXPR = "_metadata.file_path AS source_path"
_ERROR_PREFIX = "Unreadable CSV file "
# Whole-file parsing needs several times the file size in memory, so limit it to this fraction of the max split size.
_WHOLE_FILE_FRACTION = 1 / 8
_MAX_CONCURRENT_HEADER_READS = 16


class FeedLayoutError(ValueError):
    """Raised when a header has a missing or duplicate column, or malformed quotes make record boundaries ambiguous."""


@contextmanager
def layout_errors() -> Iterator[None]:
    """Re-raise Spark task failures caused by an invalid CSV layout as `FeedLayoutError`."""
    try:
        yield
    except Exception as error:
        if match := re.search(
            f"{_ERROR_PREFIX}.*?(?= SQLSTATE|$)", str(error), re.MULTILINE
        ):
            raise FeedLayoutError(match[0]) from error
        raise


def read_records(
    spark: SparkSession,
    paths: list[str],
    columns: Sequence[str],
    line_breaks: bool,
    path_filter: Column,
) -> DataFrame:
    """Read records from the files under `paths`, in the format of `split_files_into_records`.

    Only files whose `source_path` matches `path_filter` are opened. Small files are read whole, including
    the header. For large files, the header is read separately and joined to the lines of every split.
    """

    def scan_files(**options: object) -> DataFrame:
        files_df = spark.read.load(paths, recursiveFileLookup=True, **options)
        return files_df.selectExpr("*", SOURCE_PATH_EXPR, "_metadata.file_size").filter(
            path_filter
        )

    whole_files_df = scan_files(format="text", wholetext=True)
    is_large = col("file_size") > int(
        spark._jconf.filesMaxPartitionBytes() * _WHOLE_FILE_FRACTION
    )
    large_files = (
        []
        if line_breaks
        else scan_files(format="binaryFile")
        .filter(is_large)
        .select("source_path")
        .collect()
    )
    if not large_files:
        return split_files_into_records(whole_files_df, columns, line_breaks)

    layouts_df = _with_column_positions(
        _read_headers(spark, [path for (path,) in large_files]), columns
    )
    lines_df = _drop_blank_lines(
        scan_files(format="text").filter(is_large)
    ).withColumnRenamed("value", "record")
    small_file_records_df = split_files_into_records(
        whole_files_df.filter(~is_large), columns, line_breaks
    )
    return small_file_records_df.unionByName(
        lookup_join(lines_df, layouts_df, "source_path", "inner")
    )


def split_files_into_records(
    files_df: DataFrame, columns: Sequence[str], line_breaks: bool
) -> DataFrame:
    """Explode each file's full text in `value` into one row per non-blank `record`. Supports batch and streaming.

    Each row also has the file's `header` (its first record), the header's field count (`width`), the
    `positions` of the requested `columns`, and any `missing` column names.
    """
    content = col("value")
    layouts_df = _with_column_positions(
        files_df.withColumn("header", csv_text.first_record(content, line_breaks)),
        columns,
    )
    return layouts_df.withColumn(
        "record", explode(csv_text.records(content, line_breaks))
    ).drop("value")


def extract_named_fields(
    records_df: DataFrame, columns: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Extract `columns` from each record, followed by `passthrough_cols`. Empty or missing fields become null."""
    fields_df = records_df.select(
        csv_text.fields(col("record")).alias("fields"), "positions", *passthrough_cols
    )
    field_exprs = (
        f"nullif(get(fields, positions[{index}]), '') AS {name}"
        for index, name in enumerate(columns)
    )
    return fields_df.selectExpr(*field_exprs, *passthrough_cols)


def parse_and_validate_records(
    records_df: DataFrame, columns: Sequence[str], line_breaks: bool
) -> DataFrame:
    """Parse non-header records into `columns` and `source_path`.

    A file with an invalid layout fails at execution time, with its path in the error message.
    """
    record = col("record")
    error_reason = when(
        isnotnull("missing"),
        format_string("its header must name %s exactly once", "missing"),
    )
    if line_breaks:
        error_reason = error_reason.when(
            csv_text.has_malformed_quote(record), "a quoted field is malformed"
        )
    raise_error_expr = raise_error(
        format_string(f"{_ERROR_PREFIX}%s: %s", "source_path", error_reason)
    )
    is_data_row = when(error_reason.isNull(), record != col("header")).otherwise(
        raise_error_expr
    )
    return extract_named_fields(records_df.filter(is_data_row), columns, "source_path")


def _with_column_positions(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    header = col("header")
    layouts_df = files_df.withColumn("positions", csv_text.positions(header, columns))
    layouts_df = layouts_df.withColumn("width", size(csv_text.fields(header)))
    return layouts_df.withColumn(
        "missing", csv_text.names_without_position(col("positions"), columns)
    )


def _read_headers(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """Read each file's `header` in a separate Spark job, which is the only way to stop a task after one line."""

    def read_header(uri: str) -> str | None:
        first_row = _drop_blank_lines(
            spark.read.text(escape_glob(unquote(uri)))
        ).first()
        return first_row and first_row.value

    with ThreadPoolExecutor(_MAX_CONCURRENT_HEADER_READS) as pool:
        return create_literal_df(
            spark,
            zip(uris, pool.map(read_header, uris)),
            schema(source_path=TEXT, header=TEXT),
        )


def _drop_blank_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter("trim(value) <> ''")
