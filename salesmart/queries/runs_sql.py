"""DuckDB SQL that computes the expected results of the queries in `runs`."""


def apply_start_events_sql(run_log: str) -> str:
    return f"""
    SELECT * FROM {run_log}
    UNION ALL BY NAME
    SELECT run_id, dag_id, execution_date, event_time AS started_at, 'RUNNING' AS status
    FROM etl_run_events WHERE event_type = 'start' AND run_id NOT IN (SELECT run_id FROM {run_log})
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_time, event_id) = 1"""


def apply_end_events_sql(run_log: str) -> str:
    return f"""
    WITH ends AS (
        FROM etl_run_events WHERE event_type = 'end'
        QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_time DESC, event_id DESC) = 1)
    SELECT * FROM {run_log} l ANTI JOIN ends USING (run_id)
    UNION ALL
    SELECT run_id, l.dag_id, l.execution_date, l.started_at,
           e.status, e.event_time, e.rows_extracted, e.rows_loaded, e.error_message
    FROM {run_log} l JOIN ends e USING (run_id)"""


LOG_AFTER_EVENTS = apply_end_events_sql(f"({apply_start_events_sql('etl_run_log')})")

DATES_TO_RERUN = """
WITH days AS (SELECT DATE '2025-06-01' + range::INTEGER AS execution_date FROM range(365))
SELECT * FROM (
    SELECT execution_date, coalesce(l.status, 'MISSING') AS status, run_id AS last_run_id,
           count(run_id) OVER same_day AS run_count,
           max(finished_at) FILTER (l.status = 'SUCCESS') OVER same_day AS last_success_at
    FROM days LEFT JOIN etl_run_log l USING (execution_date)
    WINDOW same_day AS (PARTITION BY execution_date)
    QUALIFY row_number() OVER (PARTITION BY execution_date ORDER BY started_at DESC, run_id DESC) = 1)
WHERE status <> 'SUCCESS'"""

RUN_HEALTH = """
WITH timed AS (SELECT *, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS duration FROM etl_run_log)
SELECT dag_id, date_trunc('month', execution_date)::DATE AS month, count(*) AS run_count,
       count(*) FILTER (status = 'SUCCESS') AS succeeded, count(*) FILTER (status = 'FAILED') AS failed,
       count(*) FILTER (status = 'RUNNING') AS running, coalesce(sum(rows_loaded), 0)::BIGINT AS rows_loaded,
       median(duration) FILTER (duration >= 0) AS median_seconds, max(duration) FILTER (duration >= 0) AS max_seconds
FROM timed GROUP BY 1, 2"""

RUN_LINEAGE = """
SELECT coalesce(l.run_id, etl_run_id) AS run_id, status, rows_loaded, count(order_item_id) AS fact_rows,
       coalesce(sum(gross_revenue), 0)::DOUBLE AS gross_revenue,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(order_item_id) > 0 AND coalesce(status, '') <> 'SUCCESS' AS suspect
FROM etl_run_log l FULL JOIN fact_order_items ON l.run_id = etl_run_id GROUP BY 1, 2, 3"""
