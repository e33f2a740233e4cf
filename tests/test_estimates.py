from bisect import bisect_left, bisect_right

from salesmart.operators.key_filter import KeyFilter
from salesmart.queries import estimates
from salesmart.reports.estimates import (
    build_daily_sketches,
    estimate_distinct_counts,
    find_hot_keys,
)
from tests.helpers import run_sql, values


def test_distinct_estimates_are_within_five_percent(spark, any_snapshot):
    _, exact = run_sql(
        any_snapshot,
        """SELECT month, product_category, count(*), count(DISTINCT order_id), count(DISTINCT customer_id)
           FROM (SELECT *, date_trunc('month', order_date)::DATE AS month FROM fact_order_items)
           GROUP BY product_category, ROLLUP (month)""",
    )
    estimated = {
        row[:2]: row
        for row in estimates.approx_distinct_orders(spark, any_snapshot).collect()
    }

    assert len(estimated) == len(exact)
    for month, category, line_count, order_count, customer_count in exact:
        row = estimated[month, category]
        assert row.line_count == line_count
        assert abs(row.order_estimate - order_count) <= max(2, 0.05 * order_count)
        assert abs(row.customer_estimate - customer_count) <= max(
            2, 0.05 * customer_count
        )


def test_sketches_are_compact_and_deduplicate_ids_across_days(spark):
    fact_df = spark.range(900_000).selectExpr(
        "date_add(DATE'2026-06-01', int(id % 3)) AS order_date",
        "'books' AS product_category",
        "id div 3 AS order_id",
        "id AS customer_id",
    )
    sketches_df = build_daily_sketches(fact_df)
    assert max(len(row.customers) for row in sketches_df.collect()) < 17_000
    assert all(
        abs(row.order_estimate - 300_000) < 15_000
        for row in estimate_distinct_counts(sketches_df).collect()
    )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, any_snapshot):
    _, exact = run_sql(
        any_snapshot,
        """SELECT product_category, customer_country, list(gross_revenue::DOUBLE ORDER BY gross_revenue)
           FROM fact_order_items GROUP BY ALL""",
    )
    estimated = {
        row[:2]: row
        for row in estimates.approx_revenue_quantiles(spark, any_snapshot).collect()
    }

    assert len(estimated) == len(exact)
    for category, country, revenues in exact:
        row, count = estimated[category, country], len(revenues)
        assert row.line_count == count and row.p50 <= row.p90 <= row.p99
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(revenues, value) + 1
            max_rank = bisect_right(revenues, value)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_finds_hot_keys_in_high_cardinality_and_sparse_columns(spark):
    raw_df = spark.range(200_000).selectExpr(
        "string(CASE WHEN id % 100 = 0 THEN -7 WHEN id % 250 = 1 THEN -8 ELSE id END) AS customer_id",
        "string(CASE WHEN id % 2000 = 0 THEN -9 WHEN id % 20 = 0 THEN id END) AS product_id",
        "string(id) AS order_id",
    )
    assert values(find_hot_keys(raw_df)) == [
        ("customer_id", -7, 2000, 200_000),
        ("product_id", -9, 100, 10_000),
    ]


def test_loaded_line_filter_has_no_false_negatives(spark, any_snapshot):
    _, exact = run_sql(
        any_snapshot,
        """SELECT DISTINCT order_item_id, order_item_id IN (SELECT order_item_id FROM fact_order_items)
           FROM staged_order_items ORDER BY 1""",
    )
    estimated = values(estimates.approx_loaded_line_screen(spark, any_snapshot))

    assert [id_ for id_, _ in estimated] == [id_ for id_, _ in exact]
    assert all(
        maybe_loaded
        for (_, maybe_loaded), (_, is_loaded) in zip(estimated, exact)
        if is_loaded
    )
    new_line_flags = [
        maybe_loaded
        for (_, maybe_loaded), (_, is_loaded) in zip(estimated, exact)
        if not is_loaded
    ]
    assert sum(new_line_flags) <= 0.02 * len(new_line_flags) + 5


def test_saved_key_filter_is_compact_and_supports_incremental_updates(spark, tmp_path):
    count, path = 200_000, tmp_path / "filter"
    KeyFilter.of(spark.range(count - 1000), "id", capacity=count).save(str(path))
    assert sum(file.stat().st_size for file in path.glob("*.parquet")) < 3 * count

    updated_filter = KeyFilter.load(spark, str(path)).including(
        spark.range(count - 1000, count), "id"
    )
    flagged_df = updated_filter.screen(spark.range(2 * count), "id").filter(
        "maybe_loaded"
    )
    assert flagged_df.filter(f"id < {count}").count() == count
    assert flagged_df.filter(f"id >= {count}").count() < 0.003 * count
