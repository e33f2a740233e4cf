"""DuckDB reference SQL for the results of the queries in `streams` after all input is processed."""

from salesmart.queries.common_sql import (
    FACT_AMOUNTS,
    FEED_CTES,
    SUMMARY_AMOUNTS,
    cast_to_double,
    daily_summary_sql,
)

DISTINCT_DELIVERIES = cast_to_double(
    f"WITH {FEED_CTES} SELECT DISTINCT * FROM deliveries", "unit_price"
)

CURRENT_LINES = cast_to_double(
    f"WITH {FEED_CTES} SELECT * FROM current_lines", FACT_AMOUNTS
)

CURRENT_SUMMARY = cast_to_double(
    f"WITH {FEED_CTES} {daily_summary_sql('current_lines')}", SUMMARY_AMOUNTS
)

FILE_QUALITY = f"""
WITH {FEED_CTES}
SELECT source_path, count(*) AS raw_rows, count(*) FILTER (NOT is_valid) AS rejected_rows,
       count(*) FILTER (is_valid AND order_date < dt) AS late_rows, 10 * rejected_rows > raw_rows AS alert
FROM judged GROUP BY source_path"""

RUN_STATUS = """
WITH reports AS (SELECT DISTINCT * FROM etl_run_events WHERE event_type IN ('start', 'end')),
starts AS (
    SELECT run_id, count(*) AS attempts, min(event_time) AS started_at
    FROM reports WHERE event_type = 'start' GROUP BY run_id),
ends AS (
    FROM reports WHERE event_type = 'end'
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_time DESC, event_id DESC) = 1)
SELECT run_id, attempts, started_at, event_time AS finished_at,
       CASE WHEN event_id IS NULL THEN 'RUNNING' ELSE status END AS status, rows_loaded,
       event_id IS NULL AND started_at + INTERVAL 1 HOUR < (SELECT max(event_time) FROM reports) AS overdue
FROM starts LEFT JOIN ends USING (run_id)"""
