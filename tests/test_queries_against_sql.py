"""Compare every built-in query that has a SQL equivalent with DuckDB on typical, edge-case and empty data."""

import shutil
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from salesmart.queries import Query, loads, loads_sql
from salesmart.sources.snapshot import TABLES
from tests.helpers import assert_matches_sql, assert_same_rows, run_sql
from tests.stated_queries import SQL_BY_QUERY

CHECK_ERROR_MESSAGES = {
    "not_empty": "COUNT(*) = 0",
    "revenue_non_negative": "negative gross_revenue",
    "margin_range": "margin_pct outside",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, any_snapshot) -> dict[Query, Future]:
    """Return a comparison future per selected query. Queries run concurrently, as one alone leaves most cores idle."""

    def compare_with_sql(query: Query) -> None:
        assert_matches_sql(
            query(spark, any_snapshot), any_snapshot, SQL_BY_QUERY[query]
        )

    tests = (
        test for test in request.session.items if "comparisons" in test.fixturenames
    )
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            query: pool.submit(compare_with_sql, query)
            for query in {test.callspec.params["query"] for test in tests}
        }


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()


def test_backfill_logs_each_batch_with_its_first_failed_check(spark, any_snapshot):
    log_rows = loads.backfill_run_log(spark, any_snapshot).collect()

    def get_failed_check(message):
        return message and next(
            name for name, phrase in CHECK_ERROR_MESSAGES.items() if phrase in message
        )

    outcomes = [
        (
            r.run_id,
            r.dag_id,
            r.execution_date,
            r.status,
            r.rows_extracted,
            r.rows_loaded,
            get_failed_check(r.error_message),
        )
        for r in log_rows
    ]
    assert_same_rows(outcomes, run_sql(any_snapshot, loads_sql.BACKFILL_OUTCOMES)[1])
    assert all(row.started_at <= row.finished_at for row in log_rows)


@pytest.mark.parametrize(
    "query",
    [
        loads.load_batch,
        loads.load_staged_batches,
        loads.refresh_touched_summary_dates,
        loads.resume_unfinished_loads,
    ],
    ids=lambda query: query.__name__,
)
def test_loads_match_sql_with_multiple_run_ids_and_invalid_amounts(
    spark, tmp_path, typical, query
):
    for table_name in TABLES:
        source_table = (
            "restaged_order_items" if table_name == "staged_order_items" else table_name
        )
        shutil.copyfile(
            f"{typical}/{source_table}.parquet", tmp_path / f"{table_name}.parquet"
        )
    assert_matches_sql(query(spark, str(tmp_path)), str(tmp_path), SQL_BY_QUERY[query])
