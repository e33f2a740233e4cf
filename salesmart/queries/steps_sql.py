"""DuckDB reference SQL for the queries in `steps`, except those with the same result as a full job."""

from salesmart.queries.common_sql import (
    FACT_AMOUNTS,
    FACT_COLUMNS,
    FEED_CTES,
    FIRST_FAILED_CHECK,
    LINE_VALUES,
    REVENUE,
    STAGED_CTES,
    cast_to_double,
    margin_sql,
    ratio,
)
from salesmart.queries.loads_sql import CHECK_RESULTS, REBUILT_SUMMARY
from salesmart.queries.runs_sql import apply_end_events_sql, apply_start_events_sql

_LINE_COLUMNS = f"order_item_id, {LINE_VALUES}, dt"
_GRAIN = "summary_date, product_category, customer_country"
_CHECK_QUERY_PREFIX = (
    f"SELECT dt, violations, passed FROM ({CHECK_RESULTS}) WHERE check_name = "
)

TYPED_IDS = f"WITH {FEED_CTES} SELECT order_item_id, order_id, customer_id, product_id FROM typed"

TYPED_MEASURES = (
    f"WITH {FEED_CTES} SELECT quantity, unit_price::DOUBLE AS unit_price FROM typed"
)

RAW_DATE_COUNTS = f"""
WITH {FEED_CTES}
SELECT typed.delivered.order_date AS delivered, order_date, count(*) AS row_count FROM typed GROUP BY 1, 2"""

FILE_BATCHES = f"WITH {FEED_CTES} SELECT DISTINCT source_path, dt FROM typed"

FEED_TOTALS = f"WITH {FEED_CTES} SELECT count(*) AS row_count, count(DISTINCT order_id) AS order_count FROM typed"

COMPLETE_ROWS = cast_to_double(
    f"WITH {FEED_CTES} SELECT {_LINE_COLUMNS}, source_path FROM judged WHERE complete",
    "unit_price",
)

POSITIVE_ROWS = cast_to_double(
    f"WITH {FEED_CTES} SELECT {_LINE_COLUMNS}, source_path FROM judged WHERE positive",
    "unit_price",
)

LATEST_DELIVERIES = cast_to_double(
    f"WITH {FEED_CTES} SELECT {_LINE_COLUMNS} FROM current_lines", "unit_price"
)

LINES_WITH_CUSTOMERS = f"""
WITH {FEED_CTES}
SELECT customer_id, order_item_id, order_id, order_date, product_id, quantity, unit_price::DOUBLE AS unit_price,
       channel, dt, customer_tier, customer_country
FROM fact_lines"""

LINES_WITH_PRODUCTS = f"""
WITH {FEED_CTES}
SELECT product_id, order_item_id, order_id, order_date, customer_id, quantity, unit_price::DOUBLE AS unit_price,
       channel, dt, product_category, unit_cost::DOUBLE AS unit_cost
FROM fact_lines"""

LINE_REVENUES = (
    f"SELECT order_item_id, {REVENUE}::DOUBLE AS gross_revenue FROM fact_order_items"
)

LINE_MARGINS = f"SELECT order_item_id, {margin_sql()}::DOUBLE AS gross_margin FROM fact_order_items"

LINE_MARGIN_PERCENTS = f"""
SELECT order_item_id, {ratio(f"100 * {margin_sql()}", REVENUE)}::DOUBLE AS margin_pct FROM fact_order_items"""

CURRENT_FACT = cast_to_double(
    f"WITH {FEED_CTES} SELECT {FACT_COLUMNS} FROM current_lines", FACT_AMOUNTS
)

DAILY_ORDERS = f"SELECT {_GRAIN}, order_count FROM ({REBUILT_SUMMARY})"

DAILY_UNITS = f"SELECT {_GRAIN}, units_sold FROM ({REBUILT_SUMMARY})"

DAILY_REVENUE_AND_MARGIN = (
    f"SELECT {_GRAIN}, gross_revenue, gross_margin FROM ({REBUILT_SUMMARY})"
)

DAILY_MEAN_LINE_REVENUE = f"SELECT {_GRAIN}, avg_order_value FROM ({REBUILT_SUMMARY})"

FIRST_STAGED_LINES = (
    f"SELECT {FACT_COLUMNS} FROM staged_order_items ORDER BY dt, order_item_id LIMIT 5"
)

STAGED_ROW_COUNTS = """
SELECT dt, count(*) AS fact_rows, count(DISTINCT (order_date, product_category, customer_country)) AS summary_rows
FROM staged_order_items GROUP BY dt"""

STAGED_QUALITY = """
SELECT dt, count(*) AS line_count, 16 AS column_count, count(*) - count(customer_tier) AS missing_customers,
       count(*) - count(product_category) AS missing_products
FROM staged_order_items GROUP BY dt"""

ON_TIME_LINES = "SELECT * FROM staged_order_items WHERE order_date = dt"

NOT_EMPTY_RESULTS = f"{_CHECK_QUERY_PREFIX} 'not_empty'"

REVENUE_CHECK_RESULTS = f"{_CHECK_QUERY_PREFIX} 'revenue_non_negative'"

MARGIN_CHECK_RESULTS = f"{_CHECK_QUERY_PREFIX} 'margin_range'"

FIRST_FAILURES = f"SELECT dt, {FIRST_FAILED_CHECK} AS failed_check FROM staged_order_items GROUP BY dt"

LOADABLE_LINES = cast_to_double(
    f"WITH {STAGED_CTES} SELECT * FROM loadable", FACT_AMOUNTS
)

LINES_WITH_NEW_RUN_IDS = (
    "SELECT * REPLACE ('run-' || dt AS etl_run_id) FROM staged_order_items"
)

LOG_AFTER_STARTS = apply_start_events_sql("etl_run_log")

LOG_AFTER_ENDS = apply_end_events_sql("etl_run_log")

LOG_FROM_EVENTS = apply_end_events_sql(
    f"({apply_start_events_sql('(FROM etl_run_log LIMIT 0)')})"
)
