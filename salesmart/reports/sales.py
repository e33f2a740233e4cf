"""Sales reports over the fact table. String columns are grouped as stored, and nulls form their own group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    desc,
    expr,
    lead,
    least,
    lit,
    month,
    row_number,
    unix_date,
    when,
    year,
)

from salesmart.functions.dates import month_of
from salesmart.functions.text import comparison_key
from salesmart.operators.baskets import Baskets
from salesmart.operators.enrichment import price_list
from salesmart.operators.joins import lookup_join, lookup_join_each
from salesmart.operators.partitioning import repartition_by_key
from salesmart.operators.ranking import with_running_totals
from salesmart.operators.summary import sales_totals
from salesmart.schemas import CHANNELS
from salesmart.session import materialize


def order_totals(fact_df: DataFrame) -> DataFrame:
    """Aggregate to one row per order, taking the date, customer and channel from its first line.

    `is_mixed` flags orders whose lines differ in customer or date.
    """
    totals_df = fact_df.groupBy("order_id").agg(
        expr("min(struct(order_item_id, order_date, customer_id, channel)) AS first"),
        expr("count(*) AS line_count"),
        expr("count(DISTINCT product_id) AS product_count"),
        expr("sum(quantity) AS units"),
        expr("sum(gross_revenue) AS gross_revenue"),
        expr("sum(gross_margin) AS gross_margin"),
        expr(
            "min(customer_id) < max(customer_id) OR min(order_date) < max(order_date) AS is_mixed"
        ),
    )
    return totals_df.select(
        "order_id",
        "first.order_date",
        "first.customer_id",
        "first.channel",
        *totals_df.columns[2:],
    )


_CUBE_DIMENSIONS = ("month", "product_category", "customer_country")


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    """Replicate each row for all eight `total_level` values, setting the rolled-up dimensions to null.

    Unlike `cube`, this preserves the partitioning information in the query plan.
    """
    expanded_df = df.selectExpr(
        "*", f"explode(sequence(0, {2 ** len(_CUBE_DIMENSIONS) - 1})) AS total_level"
    )
    bitmasks = {dim: 1 << bit for bit, dim in enumerate(reversed(_CUBE_DIMENSIONS))}
    return expanded_df.withColumns(
        {
            dim: expr(f"if(total_level & {mask} = 0, {dim}, NULL)")
            for dim, mask in bitmasks.items()
        }
    )


def build_monthly_cube(fact_df: DataFrame) -> DataFrame:
    """Aggregate sales by month, category and country, with all subtotals and exact distinct counts.

    `total_level` is a bitmask of the rolled-up dimensions: 4 for month, 2 for category and 1 for country.
    A plain cube with two distinct counts would expand each line 24-fold before the shuffle. Instead, the
    distinct rows are repartitioned by ID, then expanded and deduplicated without another shuffle.
    Partitions are sized for the maximum row count after expansion.
    """
    lines_df = fact_df.select("*", month_of("order_date"))
    group_cols = ["total_level", *_CUBE_DIMENSIONS]
    ids_df = lines_df.selectExpr(
        *_CUBE_DIMENSIONS,
        "stack(2, true, order_id, false, customer_id) AS (is_order, id)",
    )
    max_expanded_rows = 2 * fact_df.count() * 2 ** len(_CUBE_DIMENSIONS)
    distinct_counts_df = (
        _expand_grouping_sets(
            repartition_by_key(ids_df.distinct(), ["is_order", "id"], max_expanded_rows)
        )
        .distinct()
        .groupBy(*group_cols)
        .agg(
            expr("count_if(is_order) AS order_count"),
            expr("count_if(NOT is_order) AS customer_count"),
        )
    )
    totals_df = _expand_grouping_sets(
        lines_df.groupBy(*_CUBE_DIMENSIONS).agg(*sales_totals())
    )
    union_df = distinct_counts_df.unionByName(totals_df, allowMissingColumns=True)
    return union_df.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in union_df.columns[len(group_cols) :])
    )


def compute_revenue_by_tier_and_channel(fact_df: DataFrame) -> DataFrame:
    """Return each tier's monthly revenue pivoted by normalized channel, with month-over-month growth."""
    # Pre-aggregate so that channel names are normalized once per group rather than once per line.
    preaggregated_df = fact_df.groupBy(
        month_of("order_date"), "customer_tier", "channel"
    ).agg(F.sum("gross_revenue").alias("revenue"))
    channel = comparison_key("channel")
    normalized_df = preaggregated_df.withColumn(
        "channel", when(channel.isin(*CHANNELS), channel).otherwise("other")
    )
    monthly_df = normalized_df.groupBy("month", "customer_tier").agg(
        *(
            expr(f"sum(if(channel = '{name}', revenue, 0)) AS {name}_revenue")
            for name in (*CHANNELS, "other")
        ),
        expr("sum(revenue) AS total_revenue"),
    )
    month_index = year("month") * 12 + month("month")
    previous_month_window = (
        Window.partitionBy("customer_tier").orderBy(month_index).rangeBetween(-1, -1)
    )
    return monthly_df.withColumn(
        "previous", F.max("total_revenue").over(previous_month_window)
    ).selectExpr(
        *monthly_df.columns,
        "try_divide(double(total_revenue - previous), double(previous)) AS growth",
    )


def compute_rolling_sales(fact_df: DataFrame) -> DataFrame:
    """Return daily revenue, rolling 7- and 28-day revenue, and exact 28-day distinct customers per category.

    Each purchase opens an interval that ends after 28 days or at the customer's next purchase, whichever
    comes first. The distinct count is then a running sum of +1 and -1 events, so no window has to collect
    a set of customers. Every window partition has at most one row per day.
    """
    purchases_df = fact_df.groupBy(
        "product_category", "customer_id", unix_date("order_date").alias("day")
    ).agg(F.sum("gross_revenue").alias("revenue"))
    next_purchase_day = lead("day").over(
        Window.partitionBy("customer_id", "product_category").orderBy("day")
    )
    events_df = purchases_df.withColumn(
        "lapses", least(col("day") + 28, next_purchase_day)
    ).selectExpr(
        "product_category",
        "stack(2, day, 1, revenue, lapses, -1, NULL) AS (day, buyers, revenue)",
    )
    daily_df = events_df.groupBy("product_category", "day").agg(
        F.sum("buyers").alias("buyers"), F.sum("revenue").alias("gross_revenue")
    )
    category_window = Window.partitionBy("product_category").orderBy("day")
    rolling_df = daily_df.select(
        "product_category",
        date_from_unix_date("day").alias("order_date"),
        "gross_revenue",
        F.sum("gross_revenue")
        .over(category_window.rangeBetween(-6, 0))
        .alias("revenue_7d"),
        F.sum("gross_revenue")
        .over(category_window.rangeBetween(-27, 0))
        .alias("revenue_28d"),
        F.sum("buyers").over(category_window).alias("customers_28d"),
    )
    # Drop days that have only expiry (-1) events and no sales.
    return rolling_df.filter("gross_revenue IS NOT NULL")


def rank_best_sellers(
    fact_df: DataFrame, products_df: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` products by revenue per month and category, breaking ties by lowest product ID.

    Spark applies the row number limit within each task first, so no task ranks a whole category.
    """
    rank_window = Window.partitionBy("month", "product_category").orderBy(
        desc("gross_revenue"), "product_id"
    )
    top_products_df = (
        fact_df.groupBy(month_of("order_date"), "product_category", "product_id")
        .agg(*sales_totals())
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
    )
    return top_products_df.join(
        products_df.select("product_id", "product_name"), "product_id", "left"
    ).select(
        "month",
        "product_category",
        "position",
        "product_id",
        "product_name",
        "units_sold",
        "gross_revenue",
    )


def assign_abc_classes(
    fact_df: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by the revenue share of higher-ranked products."""
    revenue_df = (
        fact_df.groupBy("product_id")
        .agg(expr("sum(gross_revenue) AS gross_revenue"))
        .filter("gross_revenue > 0")
    )
    ranked_df = with_running_totals(
        revenue_df,
        [desc("gross_revenue"), "product_id"],
        {"position": lit(1), "earned": col("gross_revenue")},
    )
    return ranked_df.selectExpr(
        "product_id",
        "gross_revenue",
        "position",
        "double(earned) / double(total_earned) AS cumulative_share",
        f"""CASE WHEN (earned - gross_revenue) * 100 < total_earned * {a_percent} THEN 'A'
                 WHEN (earned - gross_revenue) * 100 < total_earned * {b_percent} THEN 'B'
                 ELSE 'C' END AS abc_class""",
    )


def summarize_discount_bands(fact_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Aggregate sales by category and discount band, including the total discount from list price."""
    band_expr = """CASE WHEN list_price IS NULL THEN 'unknown'
                   WHEN unit_price > list_price THEN 'above_list'
                   WHEN unit_price = list_price THEN 'at_list'
                   WHEN unit_price >= 0.9 * list_price THEN 'up_to_10'
                   WHEN unit_price >= 0.8 * list_price THEN 'up_to_20'
                   ELSE 'over_20' END AS band"""
    return (
        lookup_join(
            fact_df, price_list(products_df), "product_id", spread_by="order_item_id"
        )
        .groupBy("product_category", expr(band_expr))
        .agg(
            expr("count(*) AS line_count"),
            *sales_totals(),
            expr("sum(quantity * (list_price - unit_price)) AS discount_amount"),
        )
    )


def find_product_pairs(lines_df: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Find products frequently bought together, with each pair's lift and its confidence in both directions."""
    baskets = Baskets.of(lines_df, min_lines=min_baskets)
    product_counts_df = materialize(baskets.items().groupBy("product_id").count())
    pair_counts_df = lookup_join_each(
        baskets.frequent_pairs(min_baskets),
        product_a=product_counts_df.toDF("product_a", "baskets_a"),
        product_b=product_counts_df.toDF("product_b", "baskets_b"),
    )
    return pair_counts_df.selectExpr(
        "product_a",
        "product_b",
        "pair_orders",
        "pair_orders / baskets_a AS confidence_a_to_b",
        "pair_orders / baskets_b AS confidence_b_to_a",
        f"double(pair_orders) * {baskets.count()} / (double(baskets_a) * baskets_b) AS lift",
    )
