"""Load jobs that write transformed batches to the warehouse.

Multiple batches are merged in a single pass over the fact table, with the same result as loading them
sequentially, oldest first. Every step is idempotent, so an interrupted job can simply be rerun.
"""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Row

from salesmart.functions.dates import isin_dates, date_literal
from salesmart.operators.checks import STORABLE_CHECK, BatchRejected, profile_batches
from salesmart.operators.enrichment import with_run_id
from salesmart.operators.merge import net_changes
from salesmart.plans.runs import (
    MANUAL,
    BatchesFailed,
    Clock,
    Run,
    dates_of,
    load_times,
    per_batch,
    raise_breakdowns,
    run_ids,
    run_logged,
    runs_of,
    utc_now,
)
from salesmart.plans.transform import batch_summaries
from salesmart.session import materialize, scratch_scope
from salesmart.sources.dated_folders import create_partition_overwrite_writer
from salesmart.sources.staging import StagingArea
from salesmart.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)


def load_fact(fact: Table, lines: DataFrame, load_time: Column | None = None) -> int:
    """Upsert batches of order lines and return the number of rows inserted or updated.

    `loaded_at` records when a line was first loaded, so updates preserve it.
    """
    return fact.upsert(net_changes(lines, load_time), keep=["loaded_at"])


def own_date_rows(summaries: DataFrame, runs: Sequence[Run]) -> DataFrame:
    """Return the summary rows whose date matches their batch date, tagged with the batch's run ID.

    Rows for other dates are excluded because a few late-arriving lines do not represent that day's total.
    Use `maintenance.load_and_refresh` to account for them.
    """
    return with_run_id(summaries.filter("summary_date = dt"), run_ids(runs)).drop("dt")


def load_summary(table: Table, summaries: DataFrame, runs: Sequence[Run]) -> None:
    """Overwrite each run's date with its batch's summary for that date, even if the summary is empty."""
    table.replace_dates(own_date_rows(summaries, runs), dates_of(runs))


def load_from_staging(
    staging: StagingArea,
    warehouse: Warehouse,
    runs: Sequence[Run],
    restamp: bool = False,
) -> None:
    """Load staged batches and record the outcome on each run, without writing to the run log."""
    lines = staging.fact.read(dates_of(runs))
    summaries = staging.summary.read(dates_of(runs))
    _load_then_validate(
        with_run_id(lines, run_ids(runs)) if restamp else lines,
        summaries,
        warehouse,
        runs,
    )


def load_staged(
    staging: StagingArea,
    warehouse: Warehouse,
    runs: Sequence[Run] | None = None,
    restamp: bool = False,
    clock: Clock = utc_now,
) -> list[Run]:
    """Load, validate and log staged batches without rerunning the transform.

    By default, every staged batch is loaded under the run IDs on its lines, and each ID is logged. With
    `restamp`, the lines take the IDs of the given `runs` instead. A failed batch does not block the others,
    but `BatchesFailed` is raised once all runs have been logged.
    """
    runs = staged_runs(staging) if runs is None else runs
    load_batches = partial(load_from_staging, staging, warehouse, restamp=restamp)
    with scratch_scope():
        line_counts = (
            None if restamp else materialize(staging.fact.line_counts(dates_of(runs)))
        )
        run_logged(
            warehouse.run_log, runs, load_batches, clock=clock, line_counts=line_counts
        )
    if errors := [run.error for run in runs if run.error]:
        raise BatchesFailed(runs) from errors[0]
    return list(runs)


def staged_runs(staging: StagingArea, dag_id: str = MANUAL) -> list[Run]:
    """Return one run per staged batch. Empty batches are included because they must still clear their date."""
    runs_by_date = {run.dt: run for run in runs_of(staging.fact.read(), dag_id)}
    return [
        runs_by_date.get(dt) or Run.scheduled(dt, dag_id=dag_id)
        for dt in staging.fact.dates()
    ]


def load_folders(
    fact_path: str,
    summary_path: str,
    warehouse: Warehouse,
    run: Run,
    clock: Clock = utc_now,
) -> Run:
    """Load one batch like `load_staged`, but from arbitrary Parquet paths, tagging rows with the run's ID.

    If the run fails, its error is logged and then raised.
    Column types may differ from the warehouse schema, such as strings for IDs or doubles for amounts.
    """

    def read_batch(path: str) -> DataFrame:
        return warehouse.fact.spark.read.parquet(str(path)).withColumn(
            "dt", date_literal(run.dt)
        )

    def load_batches(batch_runs: Sequence[Run]) -> None:
        _load_then_validate(
            with_run_id(read_batch(fact_path), run_ids(batch_runs)),
            read_batch(summary_path),
            warehouse,
            batch_runs,
        )

    run_logged(warehouse.run_log, [run], load_batches, clock=clock)
    if run.error:
        raise run.error
    return run


def load_validated(
    lines: DataFrame,
    warehouse: Warehouse,
    rejected_dir: str,
    dag_id: str = MANUAL,
    clock: Clock = utc_now,
) -> list[Run]:
    """Validate batches before writing to the warehouse and load only those that pass.

    Rejected batches are written in full to `rejected_dir`, with the batch's `failed_check` on each line.
    Any failure other than a rejection is logged and then raised as `BatchesFailed`.
    """
    runs = runs_of(lines, dag_id)
    profiles = _profile_runs(lines, runs)
    failed_checks = {
        dt: profile.failed_check or STORABLE_CHECK.name
        for dt, profile in profiles.items()
        if profile.error
    }
    rejected = lines.filter(isin_dates("dt", failed_checks)).withColumn(
        "failed_check", per_batch(failed_checks)
    )
    create_partition_overwrite_writer(rejected).parquet(rejected_dir)

    def load_batches(batch_runs: Sequence[Run]) -> None:
        _merge(
            warehouse,
            lines,
            batch_summaries(lines),
            [run for run in batch_runs if run.dt not in failed_checks],
        )
        _apply_verdicts(batch_runs, profiles)

    with scratch_scope():
        line_counts = materialize(lines.groupBy("dt", "etl_run_id").count())
        run_logged(
            warehouse.run_log, runs, load_batches, clock=clock, line_counts=line_counts
        )
    raise_breakdowns(runs)
    return runs


def _load_then_validate(
    lines: DataFrame, summaries: DataFrame, warehouse: Warehouse, runs: Sequence[Run]
) -> None:
    """Load the batches, then record the validation result on each run.

    A batch containing a value the warehouse cannot store is skipped entirely. A batch that only fails a
    data quality check is marked as failed but stays loaded for inspection.
    """
    profiles = _profile_runs(lines, runs)
    _merge(
        warehouse, lines, summaries, [run for run in runs if profiles[run.dt].storable]
    )
    _apply_verdicts(runs, profiles)


def _profile_runs(lines: DataFrame, runs: Sequence[Run]) -> dict[date, Row]:
    """Profile the batches in a single scan shared by the type check and the later validation."""
    profiles = {
        row.dt: row for row in profile_batches(lines, dates=dates_of(runs)).collect()
    }
    for run in runs:
        profile = profiles[run.dt]
        counts = profile.line_count, profile.missing_customers, profile.missing_products
        run.rows_extracted, run.missing_customers, run.missing_products = counts
        log.info(
            "Batch %s: %d lines, %d without a customer match, %d without a product match",
            run.dt,
            *counts,
        )
        if late_line_count := profile.line_count - profile.rows_checked:
            log.info(
                "Batch %s: %d lines are of other dates and stay out of the summary",
                run.dt,
                late_line_count,
            )
    return profiles


def _merge(
    warehouse: Warehouse, lines: DataFrame, summaries: DataFrame, runs: Sequence[Run]
) -> None:
    if not runs:
        return
    load_fact(
        warehouse.fact, lines.filter(isin_dates("dt", dates_of(runs))), load_times(runs)
    )
    for run in runs:
        run.rows_loaded = run.rows_extracted
    load_summary(warehouse.summary, summaries, runs)


def _apply_verdicts(runs: Sequence[Run], profiles: dict[date, Row]) -> None:
    for run in runs:
        error_message = profiles[run.dt].error
        run.error = BatchRejected(error_message) if error_message else None
