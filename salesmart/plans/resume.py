"""Recovery job that loads only the staged runs not marked as successful in the run log.

A staged run is identified by its batch date and run ID. A batch can contain any number of runs, so unlike
the batches in other load jobs, they stay in a DataFrame and are never collected to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from salesmart.functions.dates import isin_dates, time_literal
from salesmart.operators.calendar import distinct_dates
from salesmart.operators.checks import ON_TIME, profile_batches
from salesmart.operators.conform import conform_to_schema
from salesmart.operators.joins import lookup_join
from salesmart.operators.run_events import running_rows
from salesmart.plans.load import load_fact, load_summary
from salesmart.plans.runs import (
    MANUAL,
    STATUS_BY_ERROR,
    Clock,
    describe_error,
    runs_of,
    utc_now,
)
from salesmart.plans.transform import batch_summaries
from salesmart.schemas import RUN_END_SCHEMA, SUCCESS
from salesmart.session import materialize
from salesmart.sources.warehouse import Table, Warehouse

_STAGED_RUN_KEY = ("dt", "etl_run_id")


def resume_loads(
    lines: DataFrame, warehouse: Warehouse, dag_id: str = MANUAL, clock: Clock = utc_now
) -> DataFrame:
    """Load and log the staged runs that have not yet succeeded, keeping their original run IDs.

    Returns one row per staged run with its previous status, whether it was `resumed`, the outcome,
    and the final number of `fact_rows` with its run ID.
    """
    runs = materialize(_staged_runs(lines, warehouse.run_log))
    outcomes = _outcomes_by_id(runs)
    run_starts = outcomes.withColumns(
        {"dag_id": lit(dag_id), "started_at": time_literal(clock())}
    )
    warehouse.run_log.insert_absent(running_rows(run_starts))
    try:
        _load_resumed(lines, runs, warehouse)
    except Exception as error:
        failures = outcomes.withColumns(
            {"rows_loaded": lit(0), "error_message": lit(describe_error(error))}
        )
        _close_runs(warehouse.run_log, failures, clock)
        raise
    _close_runs(warehouse.run_log, outcomes, clock)

    fact_counts = warehouse.fact.read().groupBy("etl_run_id").count()
    return runs.join(fact_counts, "etl_run_id", "left").selectExpr(
        *_STAGED_RUN_KEY,
        "previous_status",
        "resumed",
        STATUS_BY_ERROR,
        "rows_loaded",
        "coalesce(count, 0) AS fact_rows",
    )


def _staged_runs(lines: DataFrame, run_log: Table) -> DataFrame:
    """Return each staged run's profile, whether it needs resuming, and its expected load outcome."""
    previous_statuses = run_log.read().selectExpr(
        "run_id AS etl_run_id", "status AS previous_status"
    )
    return (
        profile_batches(lines, per=_STAGED_RUN_KEY)
        .join(previous_statuses, "etl_run_id", "left")
        .selectExpr("*", f"previous_status IS DISTINCT FROM '{SUCCESS}' AS resumed")
        .selectExpr(
            "*",
            "if(resumed AND storable, line_count, 0) AS rows_loaded",
            "if(resumed, error, NULL) AS error_message",
        )
    )


def _outcomes_by_id(runs: DataFrame) -> DataFrame:
    """Aggregate resumed runs' outcomes by run ID. Batches staged under the same ID share one run log row."""
    grouped_runs = runs.filter("resumed").groupBy(col("etl_run_id").alias("run_id"))
    return grouped_runs.agg(
        expr("min(dt) AS execution_date"),
        expr("sum(line_count) AS rows_extracted"),
        expr("sum(rows_loaded) AS rows_loaded"),
        expr("min(error_message) AS error_message"),
    )


def _close_runs(run_log: Table, outcomes: DataFrame, clock: Clock) -> None:
    run_ends = outcomes.selectExpr("*", STATUS_BY_ERROR).withColumn(
        "finished_at", time_literal(clock())
    )
    run_log.update(conform_to_schema(run_ends, RUN_END_SCHEMA))


def _load_resumed(lines: DataFrame, runs: DataFrame, warehouse: Warehouse) -> None:
    def get_run_lines(selected_runs: DataFrame) -> DataFrame:
        return lookup_join(
            lines, selected_runs.select(*_STAGED_RUN_KEY), _STAGED_RUN_KEY, "semi"
        )

    loadable_runs = runs.filter("resumed AND storable")
    dates = distinct_dates(loadable_runs, "dt")
    if not dates:
        return
    load_fact(warehouse.fact, get_run_lines(loadable_runs))
    # Each date is fully overwritten, so its summary must include that date's previously successful runs.
    summary_runs = runs.filter("storable").filter(isin_dates("dt", dates))
    summaries = batch_summaries(get_run_lines(summary_runs).filter(ON_TIME))
    load_summary(warehouse.summary, summaries, runs_of(summary_runs))
