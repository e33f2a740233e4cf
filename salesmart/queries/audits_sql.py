"""DuckDB reference SQL for the queries in `audits`."""

from salesmart.queries.common_sql import (
    FACT_VALUES,
    FEED_CTES,
    LINE_VALUES,
    MONTH,
    REVENUE,
    STAGED_CTES,
    cast_to_double,
    normalize_text_sql,
    margin_sql,
    names,
    ratio,
)

_CHANGED_COLUMNS_SQL = ", ".join(
    f"CASE WHEN s.{name} IS DISTINCT FROM f.{name} THEN '{name}' END"
    for name in names(FACT_VALUES)
)
UPSERT_PREVIEW = f"""
WITH {STAGED_CTES},
latest AS (FROM loadable QUALIFY dt = max(dt) OVER (PARTITION BY order_item_id)),
compared AS (
    SELECT order_item_id, dt, f.order_id IS NULL AS is_new, concat_ws(',', {_CHANGED_COLUMNS_SQL}) AS changed,
           f.order_date AS previous_order_date,
           (s.gross_revenue::DECIMAL(28,2) - coalesce(f.gross_revenue, 0))::DOUBLE AS revenue_change
    FROM latest s LEFT JOIN fact_order_items f USING (order_item_id))
SELECT order_item_id, dt,
       CASE WHEN is_new THEN 'insert' WHEN changed = '' THEN 'unchanged' ELSE 'update' END AS action,
       CASE WHEN action = 'update' THEN changed END AS changed_columns, previous_order_date, revenue_change
FROM compared"""

_DIFFERS_PREDICATE = " OR ".join(
    f"c.{name} IS DISTINCT FROM f.{name}" for name in names(LINE_VALUES)
)
FEED_WAREHOUSE_RECONCILIATION = f"""
WITH {FEED_CTES}
SELECT c.order_date, count(*) AS feed_lines, count(*) - count(f.order_id) AS missing_lines,
       count(f.order_id) FILTER ({_DIFFERS_PREDICATE}) AS different_lines, count(*) FILTER (NOT ({_DIFFERS_PREDICATE})) AS equal_lines,
       sum(c.gross_revenue)::DOUBLE AS feed_revenue, coalesce(sum(f.gross_revenue), 0)::DOUBLE AS stored_revenue
FROM current_lines c LEFT JOIN fact_order_items f USING (order_item_id) GROUP BY c.order_date"""

SUMMARY_FACT_RECONCILIATION = """
WITH s AS (
    SELECT summary_date AS d, product_category AS p, customer_country AS c, count(*) AS n,
           sum(order_count) AS orders, sum(units_sold) AS units, sum(gross_revenue) AS r, sum(gross_margin) AS m
    FROM daily_category_sales GROUP BY ALL),
f AS (
    SELECT order_date AS d, product_category AS p, customer_country AS c, count(*) AS n,
           count(DISTINCT order_id) AS orders, sum(quantity) AS units, sum(gross_revenue) AS r, sum(gross_margin) AS m
    FROM fact_order_items GROUP BY ALL)
SELECT coalesce(s.d, f.d) AS summary_date, coalesce(s.p, f.p) AS product_category,
       coalesce(s.c, f.c) AS customer_country, coalesce(s.n, 0) AS summary_rows, coalesce(f.n, 0) AS fact_lines,
       (coalesce(s.orders, 0) - coalesce(f.orders, 0))::BIGINT AS order_gap,
       (coalesce(s.units, 0) - coalesce(f.units, 0))::BIGINT AS units_gap,
       (coalesce(s.r, 0) - coalesce(f.r, 0))::DOUBLE AS revenue_gap,
       (coalesce(s.m, 0) - coalesce(f.m, 0))::DOUBLE AS margin_gap
FROM s FULL JOIN f ON s.d = f.d AND s.p IS NOT DISTINCT FROM f.p AND s.c IS NOT DISTINCT FROM f.c"""

MEASURE_MISMATCHES = cast_to_double(
    f"""
SELECT order_item_id, gross_revenue, {REVENUE} AS expected_revenue, gross_margin, {margin_sql()} AS expected_margin,
       margin_pct, {ratio("100 * expected_margin", "expected_revenue")} AS expected_margin_pct
FROM fact_order_items
WHERE gross_revenue <> expected_revenue OR gross_margin IS DISTINCT FROM expected_margin
   OR margin_pct IS DISTINCT FROM expected_margin_pct""",
    "gross_revenue expected_revenue gross_margin expected_margin margin_pct expected_margin_pct",
)

DIMENSION_ISSUES = f"""
WITH c AS (
    SELECT 'customer' AS dimension, customer_id AS id,
           coalesce(customer_tier, '') NOT IN ('standard', 'silver', 'gold', 'platinum') AS bad_tier,
           NOT regexp_full_match(coalesce(country, ''), '[A-Z][A-Z]') AS bad_country,
           count({normalize_text_sql("email")}) OVER (PARTITION BY {normalize_text_sql("email")}) > 1 AS shared_email
    FROM shop_customers),
p AS (
    SELECT 'product' AS dimension, product_id AS id,
           coalesce(category, '') NOT IN ('electronics', 'apparel', 'books', 'home', 'sports') AS bad_category,
           coalesce(unit_cost, 0) <= 0 AS bad_cost, list_price < unit_cost AS price_below_cost,
           count({normalize_text_sql("sku")}) OVER (PARTITION BY {normalize_text_sql("sku")}) > 1 AS shared_sku
    FROM shop_products)
SELECT dimension, id, issue
FROM (FROM c UNION ALL BY NAME FROM p) UNPIVOT (applies FOR issue IN (
    bad_tier, bad_country, shared_email, bad_category, bad_cost, price_below_cost, shared_sku))
WHERE applies"""

_COMPARABLE_PREDICATE = "gross_margin IS NOT NULL AND p.unit_cost IS NOT NULL"
RESTATED_MARGINS = cast_to_double(
    f"""
SELECT {MONTH} AS month, product_category, count(*) AS line_count, count(*) FILTER ({_COMPARABLE_PREDICATE}) AS compared_lines,
       count(*) FILTER ({_COMPARABLE_PREDICATE} AND coalesce(f.unit_cost <> p.unit_cost, true)) AS recosted_lines,
       sum(gross_margin) FILTER ({_COMPARABLE_PREDICATE}) AS stored_margin,
       sum({margin_sql("p.unit_cost")}) FILTER ({_COMPARABLE_PREDICATE}) AS restated_margin,
       restated_margin - stored_margin AS margin_change
FROM fact_order_items f LEFT JOIN shop_products p USING (product_id) GROUP BY 1, 2""",
    "stored_margin restated_margin margin_change",
)

PRICE_OUTLIERS = """
WITH listed AS (
    SELECT product_id, count(*) AS n, list(unit_price::DECIMAL(28,4) ORDER BY unit_price) AS prices
    FROM fact_order_items GROUP BY product_id),
usual AS (SELECT product_id, (prices[(n + 1) // 2] + prices[n // 2 + 1]) * 0.5 AS middle FROM listed WHERE n >= 5)
SELECT order_item_id, product_id, unit_price::DOUBLE AS unit_price, middle::DOUBLE AS median_price,
       CASE WHEN unit_price < middle THEN 'low' ELSE 'high' END AS direction
FROM fact_order_items JOIN usual USING (product_id)
WHERE middle > 0 AND unit_price NOT BETWEEN middle * 0.5 AND middle * 2"""

SUSPECT_SALES = f"""
WITH tested AS (
    SELECT {MONTH} AS month, order_id, gross_revenue, is_discontinued AS discontinued_product,
           NOT is_active AS inactive_customer, order_date < signup_date AS before_signup,
           gross_margin < 0 AS sold_at_loss
    FROM fact_order_items LEFT JOIN shop_customers USING (customer_id) LEFT JOIN shop_products USING (product_id))
SELECT month, rule, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       sum(gross_revenue)::DOUBLE AS gross_revenue
FROM tested UNPIVOT (met FOR rule IN (discontinued_product, inactive_customer, before_signup, sold_at_loss))
WHERE met GROUP BY month, rule"""
