"""Cast DataFrames to the column types of a target table."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    NumericType,
    StructField,
    StructType,
)

from salesmart.schemas import FACT_LINE_SCHEMA, IMPORTED_LINE_SCHEMA


def _cast_columns(
    df: DataFrame, target_types: dict[str, DataType], cast_function: str
) -> DataFrame:
    return df.selectExpr(
        *(
            (
                f"{cast_function}({name} AS {target_types[name].simpleString()}) AS {name}"
                if name in target_types
                else name
            )
            for name in df.columns
        )
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the schema's columns, in order, and cast them to its types."""
    return df.selectExpr(
        *(f"cast({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema)
    )


def _fields_to_cast(lines: DataFrame) -> list[StructField]:
    """Return the import schema fields for fact columns whose types differ from the warehouse schema."""
    return [
        field
        for field in IMPORTED_LINE_SCHEMA
        if lines.schema[field.name].dataType != FACT_LINE_SCHEMA[field.name].dataType
    ]


def to_warehouse_types(lines: DataFrame) -> DataFrame:
    """Cast fact columns that an external tool typed differently, leaving other columns unchanged.

    Doubles are cast using their printed decimal value, so 1.005 rounds to 1.01. Values that do not fit
    become null; loads use `is_unstorable` to reject such a batch before anything is written.
    """
    return _cast_columns(
        lines,
        {field.name: field.dataType for field in _fields_to_cast(lines)},
        "try_cast",
    )


def _cast_fails_sql(target_field: StructField, source_type: DataType) -> str:
    name = target_field.name
    target = target_field.dataType
    if isinstance(target, DecimalType) and isinstance(source_type, NumericType):
        # A range check is much cheaper than trying the cast. Spark orders NaN above infinity, so it catches both.
        overflow_threshold = 10 ** (target.precision - target.scale) - Decimal(
            5
        ).scaleb(-target.scale - 1)
        return f"(abs({name}) >= {overflow_threshold}) IS TRUE"
    return (
        f"({name} IS NOT NULL AND try_cast({name} AS {target.simpleString()}) IS NULL)"
    )


def is_unstorable(lines: DataFrame) -> Column:
    """Return whether a line has a value that cannot be imported: NaN, infinite, out of range or mistyped.

    Always false for lines produced by this project's own transform.
    """
    conditions = [
        _cast_fails_sql(field, lines.schema[field.name].dataType)
        for field in _fields_to_cast(lines)
    ]
    return expr(" OR ".join(conditions) or "false")


def amounts_as_doubles(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for display and export. Apply only after all arithmetic is done."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return _cast_columns(df, dict.fromkeys(decimal_columns, DoubleType()), "cast")
