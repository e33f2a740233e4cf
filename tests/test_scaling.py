"""Verify that the code paths for large or skewed data return the same results and produce the expected query plans."""

import random
import re
import statistics
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from salesmart.operators.cleaning import rejected_rows
from salesmart.operators.enrichment import fact_lines
from salesmart.operators.joins import _plan_salting, lookup_join, lookup_join_stored
from salesmart.operators.ranking import exact_medians, with_running_totals
from salesmart.queries import audits, feed, loads, runs, sales, steps
from salesmart.schemas import BIGINT, TEXT, schema
from salesmart.session import create_literal_df, materialize
from salesmart.sources.snapshot import Snapshot
from tests.helpers import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    get_physical_plan,
    get_pushed_filters,
    settings,
    values,
)
from tests.stated_queries import SQL_BY_QUERY

JVM_HUGE_METHOD_LIMIT = 8000


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.mark.parametrize(
    "query",
    [
        audits.audit_dimensions,
        audits.price_outlier_lines,
        audits.suspect_sales_report,
        audits.upsert_change_report,
        feed.orphan_key_report,
        loads.daily_order_load,
        loads.repair_unmatched_lines,
        loads.resume_unfinished_loads,
        runs.run_health_report,
        sales.basket_product_pairs,
        sales.customer_value_scores,
        sales.monthly_sales_cube,
        sales.product_abc_classes,
        steps.build_fact,
    ],
    ids=lambda query: query.__name__,
)
def test_query_matches_sql_with_many_partitions_and_no_broadcast(
    spark, awkward, as_if_large, query
):
    assert_matches_sql(query(spark, awkward), awkward, SQL_BY_QUERY[query])


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_distributes_hot_keys_across_partitions(spark, as_if_large, how):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 2 WHEN 1 THEN NULL ELSE id END AS key"
    )
    lookup_df = spark.range(0, 30_000, 2).selectExpr("id AS key", "-id AS value")

    joined_df = lookup_join(skewed_df, lookup_df, "key", how)

    assert "Broadcast" not in get_physical_plan(joined_df)
    assert values(joined_df) == values(skewed_df.join(lookup_df, "key", how))
    partition_sizes = values(joined_df.groupBy(spark_partition_id()).count(), "count")
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_salting_replicates_only_hot_keys_in_proportion_to_frequency(spark):
    df = spark.range(60_000).selectExpr(
        "id % 500 AS even",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 8 = 1 THEN 1 ELSE id END AS skewed",
    )
    lookup_df = spark.range(500).selectExpr("id AS even", "id AS skewed")

    uniform_salting, skewed_salting = _plan_salting(df, ["even"], ["skewed"])

    assert uniform_salting.copy(lookup_df).count() == 500
    assert values(
        skewed_salting.copy(lookup_df).groupBy("skewed").count().filter("count > 1")
    ) == [
        (0, pytest.approx(32, abs=1)),
        (1, pytest.approx(8, abs=1)),
    ]


def test_salting_preserves_column_pruning(spark, typical, as_if_large, capsys):
    sales.discount_margin_report(spark, typical).explain("formatted")
    read_schemas = " ".join(re.findall(r"ReadSchema: .*", capsys.readouterr().out))
    assert "order_item_id" in read_schemas and not re.search(
        "channel|etl_run_id|product_name", read_schemas
    )


def test_small_batch_lookup_avoids_shuffling_stored_table(spark):
    stored_df = spark.range(10**7).selectExpr("id", "-id AS value")
    batch_df = spark.range(10**7 - 1, 10**7 + 1)

    joined_df = lookup_join_stored(batch_df, stored_df, "id")

    assert re.search(r"BroadcastHashJoin .* LeftSemi", get_physical_plan(joined_df))
    assert values(joined_df) == [(10**7 - 1, 1 - 10**7), (10**7, None)]


def test_lookup_pushes_key_range_filters_down_to_file_scan(spark, as_if_large):
    stored_df = materialize(spark.range(10**5).selectExpr("id", "-id AS value"))

    joined_df = lookup_join_stored(spark.range(7, 10**6, 60_000), stored_df, "id")

    assert "And(GreaterThanOrEqual(id,7),LessThanOrEqual(id," in get_pushed_filters(
        joined_df
    )
    assert values(joined_df.dropna()) == [(7, -7), (60_007, -60_007)]


def test_running_totals_and_medians_for_groups_spanning_partitions(spark, as_if_large):
    rng = random.Random(5)
    groups = {
        "hot": rng.sample(range(10**6), 900),
        None: rng.sample(range(99), 50),
        "lone": [7],
    }
    df = create_literal_df(
        spark,
        [(name, x) for name in groups for x in groups[name]],
        schema(name=TEXT, x=BIGINT),
    )

    totals = with_running_totals(
        df, [desc("x")], {"running": col("x")}, per=["name"]
    ).collect()
    medians = {
        row.name: row.median for row in exact_medians(df, ["name"], "x").collect()
    }

    for name, numbers in groups.items():
        group_rows = sorted(
            (row for row in totals if row.name == name), key=lambda row: -row.x
        )
        assert [row.running for row in group_rows] == list(
            accumulate(sorted(numbers, reverse=True))
        )
        assert {row.total_running for row in group_rows} == {sum(numbers)}
        assert medians[name] == statistics.median(numbers)


def test_fact_transform_shuffles_once_and_prunes_columns(spark, typical):
    snapshot = Snapshot(spark, typical)
    plan = get_physical_plan(fact_lines(snapshot.feed, snapshot.dimensions))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_max" in plan
    assert not re.search("Python|email|product_name", plan)


def test_cube_expands_grouping_sets_after_large_shuffles(spark, typical):
    plan = get_physical_plan(sales.monthly_sales_cube(spark, typical))
    assert not re.search(
        r"hashpartitioning\((?=[^)]*total_level)(?=[^)]*is_order)", plan
    )


@pytest.mark.parametrize("report", [rejected_rows])
def test_parsing_codegen_stays_below_jit_method_size_limit(
    spark, typical, capsys, report
):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        report(Snapshot(spark, typical).feed).explain("codegen")
    method_sizes = [
        int(size)
        for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    ]
    assert 0 < max(method_sizes) < JVM_HUGE_METHOD_LIMIT
