"""Data quality metrics and load checks for transformed batches, computed in a single aggregation."""

import logging
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, expr, format_string, when

from salesmart.functions.dates import isin_dates
from salesmart.functions.text import first_matching_name
from salesmart.operators.calendar import distinct_dates
from salesmart.operators.conform import is_unstorable
from salesmart.schemas import DATE, schema
from salesmart.session import create_literal_df

log = logging.getLogger(__name__)

# Lines ordered on their batch date. Late-arriving lines are loaded too, but do not affect whether a batch passes.
ON_TIME = "order_date = dt"
# An absolute margin percentage above this limit indicates an incorrect price or cost.
MARGIN_LIMIT = 100


class Check(NamedTuple):
    name: str
    # Name of the batch profile column that holds the violation count.
    violations: str
    complaint: str

    def fails(self) -> Column:
        return expr(f"{self.violations} > 0")

    def error(self) -> Column:
        """Return the error message if the batch fails this check, or null if it passes."""
        template = f"Check {self.name} failed for %s: {self.complaint}"
        return when(
            self.fails(), format_string(template, expr("string(dt)"), self.violations)
        )


# Listed in evaluation order. Alerts on the run log match phrases in these messages.
CHECKS = (
    Check("not_empty", "is_empty", "COUNT(*) = 0 among the lines of that date"),
    Check(
        "revenue_non_negative",
        "negative_revenues",
        "negative gross_revenue on %d line(s)",
    ),
    Check(
        "margin_range",
        "extreme_margins",
        f"margin_pct outside +/-{MARGIN_LIMIT} on %d line(s)",
    ),
)
# Unlike `CHECKS`, this also covers late-arriving lines, and a batch that fails it cannot be loaded at all.
STORABLE_CHECK = Check(
    "storable",
    "unstorable_lines",
    "%d line(s) have values that the warehouse cannot store",
)


class BatchRejected(ValueError):
    """Raised when a batch fails a load check."""


def profile_batches(
    lines: DataFrame, per: Sequence[str] = ("dt",), dates: Sequence[date] | None = None
) -> DataFrame:
    """Return one row per batch with its quality metrics and check results.

    `failed_check` and `check_error` describe the first failed check, and are null if all pass.
    `storable` is true if every value fits the warehouse types. `error` is the message a load would log.
    If `dates` is given, exactly those dates are reported, including any with no lines.
    """
    metrics = lines.groupBy(*per).agg(
        expr("count(*) AS line_count"),
        expr("count_if(customer_tier IS NULL) AS missing_customers"),
        expr("count_if(product_category IS NULL) AS missing_products"),
        count_if(is_unstorable(lines)).alias("unstorable_lines"),
        expr(f"count_if({ON_TIME}) AS rows_checked"),
        expr(f"count_if({ON_TIME} AND gross_revenue < 0) AS negative_revenues"),
        expr(
            f"count_if({ON_TIME} AND abs(margin_pct) > {MARGIN_LIMIT}) AS extreme_margins"
        ),
    )
    if dates is not None:
        requested_dates = create_literal_df(
            lines.sparkSession, zip(dates), schema(dt=DATE)
        )
        metrics = requested_dates.join(metrics, "dt", "left").fillna(0)
    check_error = coalesce(*(check.error() for check in CHECKS))
    result_columns = {
        "failed_check": first_matching_name(
            {check.name: check.fails() for check in CHECKS}
        ),
        "check_error": check_error,
        "storable": ~STORABLE_CHECK.fails(),
        "error": coalesce(STORABLE_CHECK.error(), check_error),
    }
    return metrics.selectExpr("*", "bigint(rows_checked = 0) AS is_empty").withColumns(
        result_columns
    )


def check_report(lines: DataFrame) -> DataFrame:
    """Return one row per batch and check. `first_failure` flags the check that would fail the batch's run."""
    counts = [col(check.violations).alias(check.name) for check in CHECKS]
    results = profile_batches(lines).unpivot(
        ["dt", "rows_checked", "failed_check"], counts, "check_name", "violations"
    )
    return results.selectExpr(
        "dt",
        "check_name",
        "rows_checked",
        "violations",
        "violations = 0 AS passed",
        "check_name <=> failed_check AS first_failure",
    )


def require_valid(lines: DataFrame, dt: date) -> None:
    """Validate one batch, raising `BatchRejected` for the first failed check."""
    profile = profile_batches(lines.filter(isin_dates("dt", [dt])), dates=[dt]).first()
    if profile.check_error:
        raise BatchRejected(profile.check_error)


def unstorable_dates(lines: DataFrame) -> list[date]:
    """Return the dates of batches with values that do not fit the warehouse types, logging each as skipped."""
    rejected_dates = distinct_dates(lines.filter(is_unstorable(lines)), "dt")
    for dt in rejected_dates:
        log.error(
            "Batch %s has values that the warehouse cannot store and is left out", dt
        )
    return rejected_dates


def filter_storable_batches(lines: DataFrame) -> DataFrame:
    """Drop every batch that contains a value the warehouse cannot store."""
    return lines.filter(~isin_dates("dt", unstorable_dates(lines)))
