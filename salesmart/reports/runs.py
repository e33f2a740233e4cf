"""Operational reports on the ETL run log."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, expr, struct

from salesmart.functions.dates import date_literal, month_of
from salesmart.operators.ranking import exact_medians
from salesmart.schemas import FAILED, RUNNING, SUCCESS


def find_dates_to_rerun(
    run_log: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return dates in the inclusive range whose latest run did not succeed. Dates with no run get status `MISSING`."""
    dates = run_log.sparkSession.range(
        (end_date - start_date).days + 1, numPartitions=1
    ).select(
        date_add(date_literal(start_date), col("id").cast("int")).alias(
            "execution_date"
        )
    )
    runs_by_date = (
        run_log.filter(
            col("execution_date").between(
                date_literal(start_date), date_literal(end_date)
            )
        )
        .groupBy("execution_date")
        .agg(
            expr("max(struct(started_at, run_id, status)) AS latest"),
            expr("count(*) AS run_count"),
            expr(
                f"max(if(status = '{SUCCESS}', finished_at, NULL)) AS last_success_at"
            ),
        )
    )
    return (
        dates.join(runs_by_date, "execution_date", "left")
        .selectExpr(
            "execution_date",
            "coalesce(latest.status, 'MISSING') AS status",
            "latest.run_id AS last_run_id",
            "coalesce(run_count, 0) AS run_count",
            "last_success_at",
        )
        .filter(f"status <> '{SUCCESS}'")
    )


def summarize_run_health(run_log: DataFrame) -> DataFrame:
    """Summarize run statuses, rows loaded and durations per DAG and month. Negative durations are ignored."""
    duration_expr = "cast(finished_at - started_at AS decimal(18,6))"
    runs = run_log.select(
        struct("dag_id", month_of("execution_date")).alias("period"),
        "status",
        "rows_loaded",
        expr(f"if(finished_at >= started_at, {duration_expr}, NULL) AS seconds"),
    )
    totals = runs.groupBy("period").agg(
        expr("count(*) AS run_count"),
        expr(f"count_if(status = '{SUCCESS}') AS succeeded"),
        expr(f"count_if(status = '{FAILED}') AS failed"),
        expr(f"count_if(status = '{RUNNING}') AS running"),
        expr("coalesce(sum(rows_loaded), 0) AS rows_loaded"),
        expr("max(seconds) AS max_seconds"),
    )
    return totals.join(
        exact_medians(runs, ["period"], "seconds"), "period", "left"
    ).selectExpr(
        "period.*", *totals.columns[1:-1], "median AS median_seconds", "max_seconds"
    )


def build_run_lineage(fact: DataFrame, run_log: DataFrame) -> DataFrame:
    """Summarize the current fact rows by run. `suspect` flags runs that have fact rows but no recorded success."""
    fact_totals = fact.groupBy(col("etl_run_id").alias("run_id")).agg(
        expr("count(*) AS fact_rows"),
        expr("sum(gross_revenue) AS gross_revenue"),
        expr("min(order_date) AS first_order_date"),
        expr("max(order_date) AS last_order_date"),
    )
    return fact_totals.join(run_log, "run_id", "full").selectExpr(
        "run_id",
        "status",
        "rows_loaded",
        "coalesce(fact_rows, 0) AS fact_rows",
        "coalesce(gross_revenue, 0) AS gross_revenue",
        "first_order_date",
        "last_order_date",
        f"fact_rows IS NOT NULL AND status IS DISTINCT FROM '{SUCCESS}' AS suspect",
    )
