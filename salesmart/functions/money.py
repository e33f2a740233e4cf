"""Exact decimal arithmetic for revenue and margin. All rounding is half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, col, when

from salesmart.schemas import WIDE_AMOUNT_TYPE

_THOUSANDTH = Decimal("0.001")


def to_cents(amount: Column) -> Column:
    return amount.cast(WIDE_AMOUNT_TYPE)


def rounded_ratio(dividend: Column, divisor: Column) -> Column:
    """Divide two numbers with at most two decimal places and round to two places. Return null if the divisor is 0.

    Spark rounds a decimal quotient to as few as six places, and double rounding can be off by a cent. To avoid
    this, the quotient is truncated to three places before rounding. The division uses 64-bit integers, which
    are much faster than decimals, and falls back to decimals on overflow.
    """
    thousandths = call_function(
        "div",
        (dividend * 100_000).try_cast("bigint"),
        (divisor * 100).try_cast("bigint"),
    )
    decimal_quotient = (dividend - dividend % (divisor * _THOUSANDTH)) / divisor
    return when(
        divisor != 0,
        coalesce(to_cents(thousandths * _THOUSANDTH), to_cents(decimal_quotient)),
    )


def line_revenue() -> Column:
    return to_cents(col("quantity") * col("unit_price"))


def line_margin(cost_column: str = "unit_cost") -> Column:
    """Compute a line's margin over the unit cost in `cost_column`: negative for a loss, null if the cost is null."""
    return to_cents(col("quantity") * (col("unit_price") - col(cost_column)))


def margin_percent(margin: Column, revenue: Column) -> Column:
    return rounded_ratio(margin * 100, revenue)
