"""Models trained on the snapshot's fact table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from salesmart.models import (
    centrality,
    recommendations,
    regressions,
    repeat_purchase,
    segments,
)
from salesmart.operators.baskets import Baskets
from salesmart.operators.calendar import sales_period
from salesmart.queries import query
from salesmart.sources.snapshot import Snapshot

# Hold out the most recent sales from training so they can be used to evaluate the predictive models.
HOLDOUT_PERIOD = timedelta(days=30)


@query
def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return centrality.copurchase_rank(Baskets.of(Snapshot(spark, data_dir).fact))


@query
def forecast_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's daily revenue for the next 14 days."""
    return regressions.revenue_forecast(Snapshot(spark, data_dir).fact)


@query
def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each category."""
    snapshot = Snapshot(spark, data_dir)
    return regressions.price_elasticity(snapshot.fact, snapshot.products)


@query
def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each buyer to one of four segments by recency, frequency and monetary value (RFM)."""
    return segments.customer_segments(Snapshot(spark, data_dir).fact)


@query
def repeat_purchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted purchase probability and actual outcome for the holdout period."""
    return repeat_purchase.repeat_purchase_scores(
        Snapshot(spark, data_dir).fact, HOLDOUT_PERIOD.days
    )


@query
def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products for each customer, training on sales before the holdout period."""
    fact_df = Snapshot(spark, data_dir).fact
    _, last_sale_date = sales_period(fact_df)
    return recommendations.recommend(
        fact_df.filter(f"order_date <= DATE'{last_sale_date - HOLDOUT_PERIOD}'")
    )
