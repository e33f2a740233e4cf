"""DuckDB SQL that computes the expected results of the queries in `sales`.

The linked groups are tested against a brute-force implementation instead.
"""

from salesmart.queries.common_sql import MONTH, cast_to_double, normalize_text_sql

_SALES_AGGREGATES = """sum(quantity)::BIGINT AS units_sold, sum(gross_revenue)::DOUBLE AS gross_revenue,
       sum(gross_margin)::DOUBLE AS gross_margin"""

ORDER_TOTALS = """
SELECT order_id, first(f.order_date ORDER BY order_item_id) AS order_date,
       first(f.customer_id ORDER BY order_item_id) AS customer_id, first(channel ORDER BY order_item_id) AS channel,
       count(*) AS line_count, count(DISTINCT product_id) AS product_count, sum(quantity)::BIGINT AS units,
       sum(gross_revenue)::DOUBLE AS gross_revenue, sum(gross_margin)::DOUBLE AS gross_margin,
       count(DISTINCT (f.customer_id, f.order_date)) > 1 AS is_mixed
FROM fact_order_items f GROUP BY order_id"""

MONTHLY_CUBE = f"""
SELECT grouping(month, product_category, customer_country)::INTEGER AS total_level,
       month, product_category, customer_country,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count, {_SALES_AGGREGATES}
FROM (SELECT *, {MONTH} AS month FROM fact_order_items)
GROUP BY CUBE (month, product_category, customer_country) HAVING count(*) > 0"""

REVENUE_BY_TIER_AND_CHANNEL = cast_to_double(
    f"""
WITH monthly AS (
    SELECT {MONTH} AS month, customer_tier,
           coalesce(sum(gross_revenue) FILTER (way = 'web'), 0) AS web_revenue,
           coalesce(sum(gross_revenue) FILTER (way = 'mobile'), 0) AS mobile_revenue,
           coalesce(sum(gross_revenue) FILTER (way = 'store'), 0) AS store_revenue,
           sum(gross_revenue) - web_revenue - mobile_revenue - store_revenue AS other_revenue,
           sum(gross_revenue) AS total_revenue
    FROM (SELECT *, {normalize_text_sql("channel")} AS way FROM fact_order_items) GROUP BY 1, 2)
SELECT m.*, (m.total_revenue - p.total_revenue)::DOUBLE / nullif(p.total_revenue, 0)::DOUBLE AS growth
FROM monthly m LEFT JOIN monthly p
  ON p.customer_tier IS NOT DISTINCT FROM m.customer_tier AND p.month + INTERVAL 1 MONTH = m.month""",
    "web_revenue mobile_revenue store_revenue other_revenue total_revenue",
)

ROLLING_SALES = """
SELECT d.product_category, d.order_date,
       (sum(f.gross_revenue) FILTER (f.order_date = d.order_date))::DOUBLE AS gross_revenue,
       (sum(f.gross_revenue) FILTER (f.order_date > d.order_date - 7))::DOUBLE AS revenue_7d,
       sum(f.gross_revenue)::DOUBLE AS revenue_28d, count(DISTINCT customer_id) AS customers_28d
FROM (SELECT DISTINCT product_category, order_date FROM fact_order_items) d
JOIN fact_order_items f ON f.product_category IS NOT DISTINCT FROM d.product_category
                       AND f.order_date BETWEEN d.order_date - 27 AND d.order_date
GROUP BY 1, 2"""

BEST_SELLERS = f"""
WITH sold AS (
    SELECT {MONTH} AS month, product_category, product_id, sum(quantity) AS units, sum(gross_revenue) AS revenue
    FROM fact_order_items GROUP BY ALL)
SELECT month, product_category,
       (row_number() OVER (PARTITION BY month, product_category ORDER BY revenue DESC, product_id))::INTEGER
           AS position,
       product_id, product_name, units::BIGINT AS units_sold, revenue::DOUBLE AS gross_revenue
FROM sold LEFT JOIN shop_products USING (product_id) QUALIFY position <= 10"""

ABC_CLASSES = """
WITH earners AS (SELECT product_id, sum(gross_revenue) AS revenue FROM fact_order_items GROUP BY 1 HAVING revenue > 0),
ranked AS (
    SELECT *, row_number() OVER best AS position, sum(revenue) OVER best AS reached, sum(revenue) OVER () AS total
    FROM earners WINDOW best AS (ORDER BY revenue DESC, product_id))
SELECT product_id, revenue::DOUBLE AS gross_revenue, position, reached::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN 5 * (reached - revenue) < 4 * total THEN 'A'
            WHEN 20 * (reached - revenue) < 19 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked"""

DISCOUNT_BANDS = f"""
WITH priced AS (SELECT product_id, list_price::DECIMAL(24,4) AS listed FROM shop_products WHERE list_price > 0)
SELECT product_category,
       CASE WHEN listed IS NULL THEN 'unknown' WHEN unit_price > listed THEN 'above_list'
            WHEN unit_price = listed THEN 'at_list' WHEN (listed - unit_price) * 10 <= listed THEN 'up_to_10'
            WHEN (listed - unit_price) * 5 <= listed THEN 'up_to_20' ELSE 'over_20' END AS band,
       count(*) AS line_count, {_SALES_AGGREGATES}, sum(quantity * (listed - unit_price))::DOUBLE AS discount_amount
FROM fact_order_items LEFT JOIN priced USING (product_id) GROUP BY 1, 2"""

PRODUCT_PAIRS = """
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT order_id, product_id FROM fact_order_items))
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
       count(*) / a.baskets AS confidence_a_to_b, count(*) / b.baskets AS confidence_b_to_a,
       count(*) * (SELECT count(DISTINCT order_id) FROM items) / (a.baskets * b.baskets) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets HAVING count(*) >= 3"""

VALUE_SCORES = cast_to_double(
    """
WITH totals AS (
    SELECT customer_id, ((SELECT max(order_date) FROM fact_order_items) - max(order_date))::INTEGER AS recency_days,
           count(DISTINCT order_id) AS order_count, sum(gross_revenue) AS gross_revenue,
           sum(gross_margin) AS gross_margin
    FROM fact_order_items GROUP BY customer_id)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY gross_revenue) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM totals""",
    "gross_revenue gross_margin",
)

COHORT_RETENTION = f"""
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT customer_id, min({MONTH}) AS cohort_month FROM fact_order_items GROUP BY customer_id))
SELECT cohort_month, date_diff('month', cohort_month, {MONTH})::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       sum(gross_revenue)::DOUBLE AS gross_revenue
FROM fact_order_items JOIN cohorts USING (customer_id) GROUP BY 1, 2, 3"""

TIER_HISTORY = """
WITH days AS (
    SELECT customer_id, order_date, arg_max(customer_tier, order_item_id) AS tier
    FROM fact_order_items WHERE customer_tier IS NOT NULL GROUP BY 1, 2),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date)
              - row_number() OVER (PARTITION BY customer_id, tier ORDER BY order_date) AS island
    FROM days)
SELECT customer_id, min(order_date) AS valid_from,
       lead(min(order_date)) OVER (PARTITION BY customer_id ORDER BY min(order_date)) AS valid_to,
       tier AS customer_tier, count(*) AS order_days
FROM islands GROUP BY customer_id, tier, island"""
