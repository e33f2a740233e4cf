"""Repeat-purchase probability, estimated by logistic regression on customer recency, tenure and frequency."""

import math
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, datediff, exp, expr, lit, log1p

from salesmart.functions.dates import date_literal
from salesmart.operators.calendar import sales_period
from salesmart.session import materialize

# All features are log-transformed. A visit is a day with at least one purchase.
_FEATURES = ("recency_days", "tenure_days", "visits", "visits_90d", "visits_30d")
# Floating-point sums across partitions vary slightly between runs. Round the weights for reproducibility.
_WEIGHT_PLACES = 8


def repeat_purchase_scores(
    fact: DataFrame,
    horizon_days: int = 30,
    cutoff: date | None = None,
    label_days: int | None = None,
) -> DataFrame:
    """Return the probability (`score`) of a repeat purchase within `horizon_days` for each customer as of `cutoff`.

    Training uses no data after the cutoff. Features are computed as of `label_days` before it, and the label is
    whether the customer bought again in that window. The cutoff defaults to one horizon before the last sale,
    so that `bought_again` can be used to backtest the scores.

    `label_days` defaults to the smaller of the horizon and half the history. If it differs from the horizon,
    the odds are scaled by `horizon_days / label_days`.
    """
    visits = materialize(fact.select("customer_id", "order_date").distinct())
    first_date, last_date = sales_period(visits)
    cutoff = cutoff or last_date - timedelta(days=horizon_days)
    label_days = label_days or max(
        1, min(horizon_days, (cutoff - first_date).days // 2)
    )
    training_visits = visits.filter(col("order_date") <= date_literal(cutoff))
    fitted_log_odds = _fit_log_odds(
        _customer_features_as_of(training_visits, cutoff - timedelta(days=label_days))
    )
    # Customers with the same features still buy at different rates. If those rates are exponentially distributed,
    # the odds of a purchase are proportional to the window length.
    log_odds = fitted_log_odds + math.log(horizon_days / label_days)
    score = 1 / (1 + exp(-log_odds))
    return _customer_features_as_of(visits, cutoff).select(
        "customer_id", "recency_days", "bought_again", score.alias("score")
    )


def _customer_features_as_of(visits: DataFrame, as_of_date: date) -> DataFrame:
    """Return point-in-time features for customers who had bought by `as_of_date`, and whether they bought after it."""
    return (
        visits.withColumn("age", datediff(date_literal(as_of_date), "order_date"))
        .groupBy("customer_id")
        .agg(
            expr("min(if(age >= 0, age, NULL)) AS recency_days"),
            expr("max(age) AS tenure_days"),
            expr("count_if(age >= 0) AS visits"),
            expr("count_if(age BETWEEN 0 AND 89) AS visits_90d"),
            expr("count_if(age BETWEEN 0 AND 29) AS visits_30d"),
            expr("min(age) < 0 AS bought_again"),
        )
        .filter("visits > 0")
    )


def _fit_log_odds(examples: DataFrame) -> Column:
    """Fit the log odds of `bought_again`, falling back to a smoothed base rate if either class is missing.

    The fitted model is returned as a column expression, so scoring does not need ML vectors.
    """
    examples = materialize(examples)
    num_examples, num_positives = examples.selectExpr(
        "count(*)", "count_if(bought_again)"
    ).first()
    if num_positives in (0, num_examples):
        return lit(math.log((num_positives + 1) / (num_examples - num_positives + 1)))
    features = [log1p(name) for name in _FEATURES]
    labelled = examples.select(
        array_to_vector(array(*features)).alias("features"),
        col("bought_again").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01).fit(labelled)
    intercept, *weights = (
        round(float(weight), _WEIGHT_PLACES)
        for weight in (model.intercept, *model.coefficients)
    )
    return intercept + sum(
        weight * feature for weight, feature in zip(weights, features, strict=True)
    )
