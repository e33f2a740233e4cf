import random
from collections import Counter

import pytest

from salesmart.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.helpers import LARGE_DATA_CONF, settings, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    split_ascii_words,
    documents,
    with_conflicting_columns,
)


def get_allocations_by_source(plan):
    allocations = Counter()
    for row in plan:
        allocations[row.source] += row.size * row.copies
    return allocations


def test_targets_are_capped_redistributed_and_met_within_one_document(spark):
    # B's share of the 10,000 words is 5/13, capped at 300. The null source then gets 5/8 of the rest, capped at 3,000.
    doc_counts = {"B": 10, "a": 490, "é": 400, None: 100}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    docs_df = documents(
        spark,
        [(n, "w " * (5 + n % 2 * 10), source) for n, source in enumerate(sources)],
    )

    plan = plan_mix(docs_df, MixConfig((5, 2, 1), fan_in=8)).collect()
    with settings(spark, LARGE_DATA_CONF):
        repartitioned_plan = plan_mix(
            docs_df.repartition(5), MixConfig((5, 2, 1), fan_in=8)
        ).collect()

    targets = {"B": 300, "a": 6700 * 2 / 3, "é": 6700 / 3, None: 3000}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert get_allocations_by_source(plan) == pytest.approx(targets, abs=15)
    assert all(abs(row.copies - row.target / row.source_size) < 1 for row in plan)
    assert sorted(plan) == sorted(repartitioned_plan) and len(plan) == len(sources)


def test_short_documents_offset_rounding_error_of_long_documents(spark):
    rng = random.Random(1)
    docs_df = documents(
        spark,
        [(n, "w " * round(2 ** rng.uniform(2, 12)), f"s{n % 20}") for n in range(1000)],
    )

    plan = plan_mix(docs_df, MixConfig((5, 2, 1), fan_in=8)).collect()

    assert get_allocations_by_source(plan) == pytest.approx(
        {row.source: row.target for row in plan}, rel=0.005
    )
    assert (
        all(abs(row.copies - row.target / row.source_size) < 1 for row in plan)
        and len(plan) == 1000
    )


def test_sampling_rate_is_independent_of_document_length(spark):
    docs_df = documents(
        spark, [(n, "w " * (1, 10, 100)[n % 3], "ab"[n % 2]) for n in range(12_000)]
    )

    plan_df = plan_mix(docs_df, MixConfig({"a": 0.3, "b": 1.7, "unused": 9}))

    for source, _, avg_copies in (
        plan_df.groupBy("source", "size").avg("copies").collect()
    ):
        assert avg_copies == pytest.approx({"a": 0.3, "b": 1.7}[source], abs=0.04)


def test_edge_case_rows_are_planned_once_and_output_matches_plan(spark):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    config = MixConfig({"web": 5, None: 2, "books": 1})

    plan = plan_mix(docs_df, config).collect()
    mixed_df = mix_sources(docs_df, config)

    expected_sizes = Counter(
        (doc_id, len(split_ascii_words(text))) for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert Counter((row.doc_id, row.size) for row in plan) == expected_sizes
    assert {row.copies for row in plan if row.source == "web"} == {
        3
    } and get_allocations_by_source(plan)[""] == 0
    assert mixed_df.columns == docs_df.columns
    assert Counter(values(mixed_df, "doc_id")) == Counter(
        row.doc_id for row in plan for _ in range(row.copies)
    )


def test_handles_empty_input(spark):
    assert mix_sources(documents(spark, []), MixConfig((5, 2, 1))).isEmpty()


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixConfig({"web": -1})
