"""Date lookups for job control flow. Distinct dates are few at any data size, so they are safe to collect."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPOCH = date(1970, 1, 1)


def distinct_dates(df: DataFrame, column: str | Column) -> list[date]:
    """Return the distinct non-null dates in ascending order."""
    return sorted(
        day for (day,) in df.select(column).distinct().collect() if day is not None
    )


def sales_period(fact: DataFrame) -> tuple[date, date]:
    """Return the min and max order date. Both default to `EPOCH` for an empty table, which yields empty reports."""
    min_date, max_date = fact.agg(F.min("order_date"), F.max("order_date")).first()
    return min_date or EPOCH, max_date or EPOCH
