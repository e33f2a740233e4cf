"""Sales and customer reports."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.queries import query
from salesmart.reports import customers, links, sales
from salesmart.sources.snapshot import Snapshot


@query
def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item counts, revenue and margin for each order."""
    return sales.order_totals(Snapshot(spark, data_dir).fact)


@query
def monthly_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sales cube by month, category and country, including all subtotals."""
    return sales.build_monthly_cube(Snapshot(spark, data_dir).fact)


@query
def channel_tier_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer tier's monthly revenue by channel and its month-over-month growth."""
    return sales.compute_revenue_by_tier_and_channel(Snapshot(spark, data_dir).fact)


@query
def rolling_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling revenue and distinct customer counts by category and day."""
    return sales.compute_rolling_sales(Snapshot(spark, data_dir).fact)


@query
def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each month and category."""
    snapshot = Snapshot(spark, data_dir)
    return sales.rank_best_sellers(snapshot.fact, snapshot.products)


@query
def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    return sales.assign_abc_classes(Snapshot(spark, data_dir).fact)


@query
def discount_margin_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales, margin and discount amounts by category and discount band."""
    snapshot = Snapshot(spark, data_dir)
    return sales.summarize_discount_bands(snapshot.fact, snapshot.products)


@query
def basket_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that appear together in at least three orders."""
    return sales.find_product_pairs(Snapshot(spark, data_dir).fact)


@query
def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's totals and recency, frequency and monetary value (RFM) scores."""
    return customers.compute_rfm_scores(Snapshot(spark, data_dir).fact)


@query
def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    return customers.compute_cohort_retention(Snapshot(spark, data_dir).fact)


@query
def customer_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's tier history with effective date ranges (SCD Type 2)."""
    return customers.build_tier_history(Snapshot(spark, data_dir).fact)


@query
def reissued_order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group order IDs in the feed that refer to the same order."""
    return links.find_reissued_orders(Snapshot(spark, data_dir).feed)


@query
def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that may belong to the same customer."""
    snapshot = Snapshot(spark, data_dir)
    return links.find_linked_customers(snapshot.customers, snapshot.fact)
