"""Date and timestamp expressions."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, trunc


def month_of(column: str) -> Column:
    """Truncate a date to the first day of its month, aliased as `month`."""
    return trunc(column, "month").alias("month")


def date_literal(day: date) -> Column:
    """Build a DATE literal. Unlike `lit`, this bypasses Java's legacy calendar, which skips ten days in 1582."""
    return expr(f"DATE'{day.isoformat()}'")


def time_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. `lit` would shift it by the offset between the system and session time zones."""
    return expr(f"TIMESTAMP_NTZ'{timestamp.isoformat()}'")


def isin_dates(expression: str, dates: Iterable[date]) -> Column:
    """Test whether a date column or SQL expression is in `dates`, in a form that allows predicate pushdown."""
    literals = ", ".join(f"DATE'{day.isoformat()}'" for day in dates)
    return expr(f"{expression} IN ({literals})" if literals else "false")


def in_date_ranges(column: str, ranges: Iterable[tuple[date, date]]) -> Column:
    """Test whether a date or timestamp falls in any of the inclusive date ranges. Adjacent ranges are merged."""
    merged: list[tuple[date, date]] = []
    for start, end in sorted(ranges):
        is_adjacent = merged and (start - merged[-1][1]).days == 1
        merged.append((merged.pop()[0] if is_adjacent else start, end))
    predicates = [
        f"{column} >= DATE'{start}' AND {column} < DATE'{end}' + 1"
        for start, end in merged
    ]
    return expr(" OR ".join(predicates) or "false")


def scheduled_run_id() -> Column:
    """Return the scheduled run id for batch `dt`. It is deterministic, so retries get the same id."""
    return expr("concat('run-', cast(dt AS string))")


def scheduled_load_time() -> Column:
    """Return the scheduled load time for batch `dt`: midnight at the start of the next day."""
    return expr("cast(date_add(dt, 1) AS timestamp_ntz)")
