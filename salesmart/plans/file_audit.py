"""Audit job that validates raw order files before they are loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, size, when, zeroifnull

from salesmart.functions import csv_text
from salesmart.operators.cleaning import is_valid, parse_feed, parse_field
from salesmart.schemas import FEED_COLUMNS
from salesmart.sources.csv_files import extract_named_fields
from salesmart.sources.feed import CsvFeed


def audit_files(spark: SparkSession, input_dir: str, report_dir: str) -> DataFrame:
    """Return the `missing_columns` and the total, malformed and valid record counts for each file in `input_dir`.

    Files are read line by line, as in the daily job. A record is malformed (`damaged`) if it has an unclosed quote
    or a different field count from the header, though it may still pass validation. Malformed records are written
    unmodified, with their `source_path`, to `report_dir`, which must not already exist.
    """
    feed = CsvFeed(spark, input_dir)
    record, header = col("record"), col("header")
    has_wrong_field_count = size(csv_text.fields(record)) != col("width")
    records = feed.records().withColumn(
        "damaged", csv_text.has_unclosed_quote(record) | has_wrong_field_count
    )
    records.filter(col("damaged") & (record != header)).select(
        "source_path", "record"
    ).write.parquet(report_dir)

    passthrough_columns = ("source_path", "header", "missing", "damaged")
    counts = (
        parse_feed(
            extract_named_fields(records, FEED_COLUMNS, *passthrough_columns),
            keep=passthrough_columns,
        )
        .groupBy("source_path", "header", "missing")
        .agg(
            count("*").alias("lines"),
            count_if("damaged").alias("damaged"),
            count_if(is_valid()).alias("valid"),
        )
    )
    # The counts include the header row, so it is subtracted below.
    malformed_header_count = csv_text.has_unclosed_quote(header).cast("int")
    return (
        feed.files()
        .join(counts, "source_path", "left")
        .select(
            "source_path",
            parse_field("dt").alias("dt"),
            when(header.isNull(), ",".join(FEED_COLUMNS))
            .otherwise(col("missing"))
            .alias("missing_columns"),
            zeroifnull(col("lines") - 1).alias("record_count"),
            zeroifnull(col("damaged") - malformed_header_count).alias(
                "damaged_records"
            ),
            zeroifnull("valid").alias("valid_records"),
        )
    )
