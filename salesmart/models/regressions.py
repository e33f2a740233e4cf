"""Per-category least-squares regressions. Both have closed-form solutions, so they run as plain aggregations."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    datediff,
    explode,
    expr,
    lead,
    regr_avgx,
    regr_slope,
    row_number,
    sequence,
    sqrt,
    when,
)

from salesmart.functions.dates import date_literal
from salesmart.operators.calendar import sales_period
from salesmart.operators.enrichment import price_list
from salesmart.operators.joins import lookup_join

# Separating the trend from weekly seasonality requires two observations of each weekday.
MIN_HISTORY_DAYS = 14
# Prices outside these multiples of the list price are treated as data errors.
PLAUSIBLE_PRICE_RATIO_RANGE = (Decimal("0.5"), Decimal("1.5"))


def revenue_forecast(fact: DataFrame, days_ahead: int = 14) -> DataFrame:
    """Forecast daily revenue per category using a linear trend with a separate intercept for each weekday.

    Days without sales count as 0. `fit_rmse` is the in-sample root mean squared error.
    Window partitions contain only one row per day.
    """
    first_date, last_date = sales_period(fact)
    history_days = (last_date - first_date).days + 1
    category_window = Window.partitionBy("product_category")
    weekday_window = Window.partitionBy("product_category", col("day") % 7)
    # With an intercept per weekday, the slope can be fitted on values centred on their weekday means.
    fitted = (
        _revenue_by_day(fact, first_date, history_days, days_ahead)
        .withColumn("level", avg("revenue").over(weekday_window))
        .withColumn(
            "centred_day", col("day") - regr_avgx("revenue", "day").over(weekday_window)
        )
        .withColumn(
            "slope",
            regr_slope(expr("revenue - level"), "centred_day").over(category_window),
        )
        .withColumn("forecast_revenue", expr("level + slope * centred_day"))
        .withColumn(
            "fit_rmse",
            sqrt(avg(expr("pow(revenue - forecast_revenue, 2)")).over(category_window)),
        )
    )
    forecast = fitted.filter(col("day") >= history_days).select(
        "product_category",
        date_add(date_literal(first_date), "day").alias("forecast_date"),
        "forecast_revenue",
        "fit_rmse",
    )
    return forecast if history_days >= MIN_HISTORY_DAYS else forecast.limit(0)


def _revenue_by_day(
    fact: DataFrame, first_date: date, history_days: int, days_ahead: int
) -> DataFrame:
    """Return `revenue` per category and `day` offset from `first_date`: 0 without sales, null for future days."""
    daily_sales = fact.groupBy(
        "product_category",
        datediff("order_date", date_literal(first_date)).alias("sale_day"),
    ).agg(F.sum("gross_revenue").cast("double").alias("sold"))
    # Fill date gaps by expanding each sale day up to the next one. The first also expands back to day 0.
    day_window = Window.partitionBy("product_category").orderBy("sale_day")
    start_day = when(row_number().over(day_window) == 1, 0).otherwise(col("sale_day"))
    end_day = lead("sale_day", 1, history_days + days_ahead).over(day_window) - 1
    days = daily_sales.withColumn("days", sequence(start_day, end_day)).withColumn(
        "day", explode("days")
    )
    revenue = when(expr("day = sale_day"), col("sold")).when(
        col("day") < history_days, 0
    )
    return days.select("product_category", "day", revenue.alias("revenue"))


def price_elasticity(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Fit ln(quantity) = intercept + elasticity * ln(price / list price) for each category.

    An elasticity of -2 means a 1% price cut raises quantity by about 2%. Values that cannot be estimated are null.
    """
    min_price, max_price = (
        col("list_price") * ratio for ratio in PLAUSIBLE_PRICE_RATIO_RANGE
    )
    priced_lines = lookup_join(
        fact.filter("quantity > 0"),
        price_list(products),
        "product_id",
        "inner",
        spread_by="order_item_id",
    )
    # Decimal division gives equal ratios exactly the same x, so constant prices can be detected.
    observations = priced_lines.filter(
        col("unit_price").between(min_price, max_price)
    ).selectExpr(
        "product_category",
        "ln(cast(unit_price / list_price AS decimal(16,15))) AS x",
        "ln(quantity) AS y",
    )
    return observations.groupBy("product_category").agg(
        expr("count(*) AS line_count"),
        expr("if(min(x) < max(x), regr_slope(y, x), NULL) AS elasticity"),
        expr("if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept"),
        expr(
            "if(min(x) < max(x) AND min(y) < max(y), regr_r2(y, x), NULL) AS r_squared"
        ),
    )
