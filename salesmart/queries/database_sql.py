"""DuckDB reference SQL for the queries in `database`. Some queries reuse the SQL for a Parquet load."""

from salesmart.queries.common_sql import (
    FACT_AMOUNTS,
    FACT_COLUMNS,
    FEED_CTES,
    STAGED_CTES,
    SUMMARY_AMOUNTS,
    SUMMARY_COLUMNS,
    cast_to_double,
    daily_summary_sql,
)
from salesmart.queries.loads_sql import REBUILT_SUMMARY

CUSTOMER_ATTRIBUTES = "SELECT customer_id, customer_tier, country FROM shop_customers"

PRODUCT_ATTRIBUTES = cast_to_double(
    "SELECT product_id, category, unit_cost, list_price FROM shop_products",
    "unit_cost list_price",
)

CUSTOMER_DIMENSION = (
    "SELECT customer_id, customer_tier, country AS customer_country FROM shop_customers"
)

PRODUCT_DIMENSION = cast_to_double(
    "SELECT product_id, category AS product_category, unit_cost FROM shop_products",
    "unit_cost",
)

PRICE_LIST = cast_to_double(
    "SELECT product_id, list_price FROM shop_products WHERE list_price > 0",
    "list_price",
)

FACT_AFTER_FIRST_DAY = cast_to_double(
    f"""
WITH {FEED_CTES}
SELECT {FACT_COLUMNS}, TIMESTAMP '2026-06-02' AS loaded_at FROM fact_lines WHERE dt = DATE '2026-06-01'
""",
    FACT_AMOUNTS,
)

FACT_AFTER_STAGED_LOAD = cast_to_double(
    f"""
WITH {STAGED_CTES}
SELECT {FACT_COLUMNS}, (min(dt) OVER line + 1)::TIMESTAMP AS loaded_at FROM loadable
WINDOW line AS (PARTITION BY order_item_id) QUALIFY dt = max(dt) OVER line""",
    FACT_AMOUNTS,
)

SUMMARY_AFTER_REBUILD = f"SELECT *, 'rebuild' AS etl_run_id FROM ({REBUILT_SUMMARY})"

SUMMARY_AFTER_LOAD = cast_to_double(
    f"""
WITH {STAGED_CTES}
SELECT {SUMMARY_COLUMNS}, (SELECT min(etl_run_id) FROM loadable WHERE loadable.dt = s.dt) AS etl_run_id
FROM ({daily_summary_sql("loadable", "dt,")}) s WHERE summary_date = dt
UNION ALL
SELECT {SUMMARY_COLUMNS}, etl_run_id FROM daily_category_sales WHERE summary_date NOT IN (SELECT dt FROM loadable)""",
    SUMMARY_AMOUNTS,
)
