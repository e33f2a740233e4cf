"""DuckDB SQL that computes the expected results of the queries in `loads`."""

from salesmart.queries.common_sql import (
    FACT_AMOUNTS,
    FEED_CTES,
    FIRST_FAILED_CHECK,
    PASSES_CHECKS,
    STAGED_CTES,
    SUMMARY_AMOUNTS,
    SUMMARY_COLUMNS,
    VIOLATION_COUNT_EXPRS,
    cast_to_double,
    upserted_fact_sql,
    margin_sql,
    ratio,
    daily_summary_sql,
)

FACT_AFTER_ONE_DAY = cast_to_double(
    f"WITH {FEED_CTES}, one_day AS (FROM fact_lines WHERE dt = DATE '2026-06-01') {upserted_fact_sql('one_day')}",
    FACT_AMOUNTS,
)

FACT_AFTER_BACKFILL = cast_to_double(
    f"WITH {FEED_CTES} {upserted_fact_sql('fact_lines')}", FACT_AMOUNTS
)

SUMMARY_AFTER_BACKFILL = cast_to_double(
    f"""
WITH {FEED_CTES}
SELECT {SUMMARY_COLUMNS}, 'run-' || dt AS etl_run_id
FROM ({daily_summary_sql("fact_lines", "dt,")}) WHERE summary_date = dt
UNION ALL
SELECT {SUMMARY_COLUMNS}, etl_run_id FROM daily_category_sales WHERE summary_date NOT IN (FROM batches)""",
    SUMMARY_AMOUNTS,
)

# Expected run log. Omits timestamps, which vary per run, and replaces the error message with the failed check's name.
BACKFILL_OUTCOMES = f"""
WITH {FEED_CTES}
SELECT 'run-' || dt AS run_id, 'manual' AS dag_id, dt AS execution_date,
       CASE WHEN {PASSES_CHECKS} THEN 'SUCCESS' ELSE 'FAILED' END AS status,
       count(order_item_id) AS rows_extracted, count(order_item_id) AS rows_loaded,
       {FIRST_FAILED_CHECK} AS failed_check
FROM batches LEFT JOIN fact_lines USING (dt) GROUP BY dt"""

FACT_LINES = cast_to_double(f"WITH {FEED_CTES} SELECT * FROM fact_lines", FACT_AMOUNTS)

BATCH_SUMMARIES = cast_to_double(
    f"WITH {FEED_CTES} SELECT {SUMMARY_COLUMNS}, dt FROM ({daily_summary_sql('fact_lines', 'dt,')})",
    SUMMARY_AMOUNTS,
)

FACT_AFTER_LOAD = cast_to_double(
    f"WITH {STAGED_CTES} {upserted_fact_sql('loadable')}", FACT_AMOUNTS
)

RUN_LOG_AFTER_LOAD = f"""
WITH {STAGED_CTES},
verdicts AS (
    SELECT dt, {PASSES_CHECKS} AS passes, dt IN (SELECT dt FROM loadable) AS loaded
    FROM staged_order_items GROUP BY dt),
loads AS (SELECT dt, etl_run_id AS run_id, count(*) AS size FROM staged_order_items GROUP BY dt, etl_run_id)
SELECT run_id, min(dt) AS execution_date,
       CASE WHEN bool_and(loaded AND passes) THEN 'SUCCESS' ELSE 'FAILED' END AS status,
       sum(size)::BIGINT AS rows_extracted, sum(CASE WHEN loaded THEN size ELSE 0 END)::BIGINT AS rows_loaded
FROM loads JOIN verdicts USING (dt) GROUP BY run_id"""

RESUMED_RUNS = f"""
WITH {STAGED_CTES},
checked AS (SELECT dt, etl_run_id, {PASSES_CHECKS} AS passes FROM staged_order_items GROUP BY dt, etl_run_id),
sized AS (SELECT dt, etl_run_id, bool_or(bad) AS bad, count(*) AS size FROM converted GROUP BY dt, etl_run_id),
runs AS (
    SELECT dt, etl_run_id, passes, bad, size, status AS previous_status,
           coalesce(status, '') <> 'SUCCESS' AS resumed
    FROM checked JOIN sized USING (dt, etl_run_id) LEFT JOIN etl_run_log ON run_id = etl_run_id),
loaded AS (FROM converted SEMI JOIN (FROM runs WHERE resumed AND NOT bad) USING (dt, etl_run_id)),
merged AS ({upserted_fact_sql("loaded")})
SELECT dt, etl_run_id, previous_status, resumed,
       CASE WHEN resumed AND (bad OR NOT passes) THEN 'FAILED' ELSE 'SUCCESS' END AS status,
       CASE WHEN resumed AND NOT bad THEN size ELSE 0 END AS rows_loaded,
       (SELECT count(*) FROM merged WHERE merged.etl_run_id = runs.etl_run_id) AS fact_rows
FROM runs"""

FACT_AFTER_GUARDED_LOAD = cast_to_double(
    f"""
WITH {STAGED_CTES},
passing AS (FROM loadable WHERE dt IN (SELECT dt FROM staged_order_items GROUP BY dt HAVING {PASSES_CHECKS}))
{upserted_fact_sql("passing")}""",
    FACT_AMOUNTS,
)

CHECK_RESULTS = " UNION ALL ".join(
    f"""
SELECT dt, '{check_name}' AS check_name, count(*) FILTER (order_date = dt) AS rows_checked, {count_expr} AS violations,
       {count_expr} = 0 AS passed, coalesce({FIRST_FAILED_CHECK}, '') = '{check_name}' AS first_failure
FROM staged_order_items GROUP BY dt"""
    for check_name, count_expr in VIOLATION_COUNT_EXPRS.items()
)

REBUILT_SUMMARY = cast_to_double(daily_summary_sql("fact_order_items"), SUMMARY_AMOUNTS)

REFRESHED_SUMMARY = cast_to_double(
    f"""
WITH {STAGED_CTES},
merged AS ({upserted_fact_sql("loadable")}),
touched AS (
    SELECT order_date FROM loadable
    UNION SELECT order_date FROM fact_order_items SEMI JOIN loadable USING (order_item_id))
SELECT {SUMMARY_COLUMNS}, 'refresh' AS etl_run_id FROM ({daily_summary_sql("merged")}) WHERE summary_date IN (FROM touched)
UNION ALL
SELECT {SUMMARY_COLUMNS}, etl_run_id FROM daily_category_sales WHERE summary_date NOT IN (FROM touched)""",
    SUMMARY_AMOUNTS,
)

_COST_BACKFILL_CONDITION = "f.unit_cost IS NULL AND p.unit_cost IS NOT NULL"
_NEW_MARGIN_EXPR = margin_sql("p.unit_cost")
REPAIRED_LINES = cast_to_double(
    f"""
SELECT f.* REPLACE (
    coalesce(f.customer_tier, c.customer_tier) AS customer_tier,
    coalesce(f.customer_country, c.country) AS customer_country,
    coalesce(f.product_category, p.category) AS product_category,
    coalesce(f.unit_cost, p.unit_cost) AS unit_cost,
    CASE WHEN {_COST_BACKFILL_CONDITION} THEN {_NEW_MARGIN_EXPR} ELSE f.gross_margin END AS gross_margin,
    CASE WHEN {_COST_BACKFILL_CONDITION} THEN {ratio(f"100 * {_NEW_MARGIN_EXPR}", "gross_revenue")} ELSE margin_pct END AS margin_pct)
FROM fact_order_items f LEFT JOIN shop_customers c USING (customer_id) LEFT JOIN shop_products p USING (product_id)
WHERE f.customer_tier IS NULL AND c.customer_tier IS NOT NULL
   OR f.customer_country IS NULL AND c.country IS NOT NULL
   OR f.product_category IS NULL AND p.category IS NOT NULL
   OR {_COST_BACKFILL_CONDITION}""",
    FACT_AMOUNTS,
)
