"""Parse, validate and deduplicate the raw feed into one typed row per order line."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    isnotnull,
    lit,
    nullif,
    struct,
)

from salesmart.functions.parsing import batch_date, iso_date, unit_amount, whole_number
from salesmart.operators.ranking import max_row_per_group
from salesmart.schemas import DELIVERY_SCHEMA, LINE_VALUE_COLUMNS, RAW_FEED_SCHEMA

# A line is valid only if the required fields are non-null and the positive fields are greater than zero.
REQUIRED_FIELDS = (
    "order_item_id",
    "order_id",
    "order_date",
    "customer_id",
    "product_id",
)
POSITIVE_FIELDS = ("quantity", "unit_price")


def _source_column(name: str) -> str:
    """Return the name of the raw column that a typed column is parsed from."""
    return "source_path" if name == "dt" else name


def parse_field(name: str) -> Column:
    """Return the expression that parses a `DELIVERY_SCHEMA` column from a raw feed row."""
    raw_value = col(_source_column(name))
    match name:
        case "dt":
            return batch_date(raw_value)
        case "order_date":
            return iso_date(raw_value)
        case "quantity":
            return whole_number(raw_value).try_cast("int")
        case "unit_price":
            return unit_amount(raw_value)
        case "channel":
            return nullif(raw_value, lit(""))
        case _:
            return whole_number(raw_value)


def parse_fields(raw: DataFrame, *names: str) -> DataFrame:
    """Parse and select only the named fields of each raw row."""
    return raw.select(*(parse_field(name).alias(name) for name in names))


def parse_feed(
    raw: DataFrame, keep: Sequence[str | Column] = ("source_path",)
) -> DataFrame:
    """Parse each raw row into its typed fields and batch date `dt`, followed by the `keep` columns."""
    fields = struct(*(parse_field(name).alias(name) for name in DELIVERY_SCHEMA.names))
    # Predicate pushdown through a plain projection would parse every field twice.
    # A generator blocks the pushdown, even if it yields a single row.
    return raw.select(inline(array(fields)), *keep)


def is_complete() -> Column:
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_FIELDS))


def is_positive() -> Column:
    """Return whether all `POSITIVE_FIELDS` are greater than zero. Never null, so it is safe to negate."""
    return expr(" AND ".join(f"({name} > 0) IS TRUE" for name in POSITIVE_FIELDS))


def is_valid() -> Column:
    return isnotnull("dt") & is_complete() & is_positive()


def valid_deliveries(raw: DataFrame) -> DataFrame:
    """Parse the feed and return all valid rows, without deduplicating redelivered lines."""
    return parse_feed(raw, keep=()).filter(is_valid())


def clean_lines(raw: DataFrame) -> DataFrame:
    """Deduplicate order lines within each batch, keeping the valid row with the highest order id.

    Invalid rows are dropped first, so a malformed redelivery cannot replace a valid line. Ties on order id
    are broken by the remaining columns, so the result does not depend on input order.
    """
    return max_row_per_group(
        valid_deliveries(raw), per=("order_item_id", "dt"), by=LINE_VALUE_COLUMNS
    )


def current_lines(raw: DataFrame) -> DataFrame:
    """Deduplicate across batches in one shuffle, keeping each line's `clean_lines` row from its latest batch."""
    return max_row_per_group(
        valid_deliveries(raw), per=("order_item_id",), by=("dt", *LINE_VALUE_COLUMNS)
    )


def validate_rows(raw: DataFrame) -> DataFrame:
    """Parse every row and add two structs: `delivered` (the raw row) and `fault` (its first error, if any).

    `fault` holds the `failed_field` and its `problem`: `missing`, `unreadable` or `not_positive`.
    """
    parsed = parse_feed(raw, keep=[struct(*RAW_FEED_SCHEMA.names).alias("delivered")])
    case_branches = " ".join(
        map(_fault_case_branch, ("dt", *REQUIRED_FIELDS, *POSITIVE_FIELDS))
    )
    return parsed.withColumn("fault", expr(f"CASE {case_branches} END"))


def _fault_case_branch(name: str) -> str:
    """Build the SQL `CASE` branch that reports the validation error for one typed column."""
    source = _source_column(name)
    is_invalid = f"{name} IS NULL"
    problem = f"if(delivered.{source} <> '', 'unreadable', 'missing')"
    if name in POSITIVE_FIELDS:
        is_invalid = f"({name} > 0) IS NOT TRUE"
        problem = f"if({name} IS NULL, {problem}, 'not_positive')"
    return f"WHEN {is_invalid} THEN struct('{source}' AS failed_field, {problem} AS problem)"


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the invalid rows in raw form, with the first `failed_field` and its `problem`."""
    return validate_rows(raw).filter(~is_valid()).select("delivered.*", "fault.*")
