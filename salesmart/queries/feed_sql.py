"""DuckDB SQL that computes the expected results of the queries in `feed`."""

from salesmart.queries.common_sql import (
    FEED_CTES,
    LINE_VALUES,
    REVENUE,
    cast_to_double,
    names,
)

TYPED_FEED = cast_to_double(
    f"WITH {FEED_CTES} SELECT * EXCLUDE (delivered) FROM typed", "unit_price"
)

CLEAN_LINES = cast_to_double(f"WITH {FEED_CTES} SELECT * FROM clean", "unit_price")

REJECTED_ROWS = f"""
WITH {FEED_CTES},
faults AS (
    SELECT delivered,
           CASE WHEN dt IS NULL THEN ['source_path', delivered.source_path, NULL]
                WHEN order_item_id IS NULL THEN ['order_item_id', delivered.order_item_id, NULL]
                WHEN order_id IS NULL THEN ['order_id', delivered.order_id, NULL]
                WHEN order_date IS NULL THEN ['order_date', delivered.order_date, NULL]
                WHEN customer_id IS NULL THEN ['customer_id', delivered.customer_id, NULL]
                WHEN product_id IS NULL THEN ['product_id', delivered.product_id, NULL]
                WHEN coalesce(quantity, 0) <= 0 THEN ['quantity', delivered.quantity, quantity::VARCHAR]
                ELSE ['unit_price', delivered.unit_price, unit_price::VARCHAR] END AS fault
    FROM judged WHERE NOT is_valid)
SELECT unnest(delivered), fault[1] AS failed_field,
       CASE WHEN coalesce(fault[2], '') = '' THEN 'missing'
            WHEN fault[3] IS NULL THEN 'unreadable' ELSE 'not_positive' END AS problem
FROM faults"""

FILE_STATS = f"""
WITH {FEED_CTES}
SELECT source_path, dt, count(*) AS row_count, count(DISTINCT order_id) AS order_count,
       count(DISTINCT order_item_id) AS line_count, count(*) - count(DISTINCT delivered) AS copied_rows
FROM typed GROUP BY source_path, dt"""

ROW_ACCOUNTING = f"""
WITH {FEED_CTES}
SELECT dt, count(*) AS raw_rows, count(*) FILTER (NOT complete) AS incomplete_rows,
       count(*) FILTER (complete AND NOT positive) AS not_positive_rows,
       count(*) FILTER (is_valid) - count(DISTINCT order_item_id) FILTER (is_valid) AS superseded_rows,
       count(DISTINCT order_item_id) FILTER (is_valid) AS kept_rows
FROM judged WHERE dt IS NOT NULL GROUP BY dt"""

BATCH_QUALITY = f"""
WITH {FEED_CTES}
SELECT dt, count(order_item_id) AS line_count,
       count(order_item_id) - count(customer_tier) AS missing_customers,
       count(order_item_id) - count(product_category) AS missing_products
FROM batches LEFT JOIN fact_lines USING (dt) GROUP BY dt"""

_CONFLICTING_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in names(LINE_VALUES)
)
CONFLICTING_DELIVERIES = f"""
WITH {FEED_CTES},
variants AS (SELECT *, count(*) AS copies FROM deliveries GROUP BY ALL),
ranked AS (SELECT *, rank() OVER (PARTITION BY dt, order_item_id ORDER BY order_id DESC) AS place FROM variants)
SELECT dt, order_item_id, sum(copies)::BIGINT AS deliveries, count(*) AS versions,
       max(order_id) AS winning_order_id, count(*) FILTER (place = 1) > 1 AS tied,
       concat_ws(',', {_CONFLICTING_COLUMN_EXPRS}) AS differing_columns
FROM ranked GROUP BY dt, order_item_id HAVING count(*) > 1"""

LATE_ARRIVALS = f"""
WITH {FEED_CTES},
marked AS (
    SELECT *, EXISTS (FROM clean e WHERE e.order_item_id = c.order_item_id AND e.dt < c.dt) AS resent,
           count(*) OVER (PARTITION BY dt) AS batch_lines
    FROM clean c)
SELECT dt, order_date, (dt - order_date)::INTEGER AS days_late, count(*) AS line_count,
       count(*) FILTER (resent) AS resent_lines, sum({REVENUE})::DOUBLE AS gross_revenue,
       count(*) / max(batch_lines) AS batch_share
FROM marked GROUP BY dt, order_date"""

_CHANGE_CONDITION = " OR ".join(
    f"{name} IS DISTINCT FROM lag({name}) OVER history" for name in names(LINE_VALUES)
)
LINE_VERSIONS = cast_to_double(
    f"""
WITH {FEED_CTES},
starts AS (SELECT * FROM clean WINDOW history AS (PARTITION BY order_item_id ORDER BY dt) QUALIFY {_CHANGE_CONDITION})
SELECT * EXCLUDE (dt), (row_number() OVER versions)::INTEGER AS version,
       dt AS valid_from, lead(dt) OVER versions AS valid_to
FROM starts WINDOW versions AS (PARTITION BY order_item_id ORDER BY dt)""",
    "unit_price",
)

ORPHAN_KEYS = f"""
WITH {FEED_CTES},
orphans AS (
    SELECT 'customer' AS dimension, customer_id AS id, gross_revenue, order_date
    FROM current_lines ANTI JOIN shop_customers USING (customer_id)
    UNION ALL
    SELECT 'product', product_id, gross_revenue, order_date
    FROM current_lines ANTI JOIN shop_products USING (product_id))
SELECT dimension, id, count(*) AS line_count, sum(gross_revenue)::DOUBLE AS gross_revenue,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM orphans GROUP BY dimension, id"""

EXPORTED_LINES = """
SELECT order_item_id, order_id, order_date, customer_id, product_id, quantity,
       unit_price::DOUBLE AS unit_price, nullif(channel, '') AS channel, order_date AS dt
FROM fact_order_items"""
