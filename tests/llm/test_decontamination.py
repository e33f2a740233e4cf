import numpy as np
import pytest

from salesmart.llm.decontamination import (
    LeakSearchConfig,
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from salesmart.llm.hamming_index import (
    HammingIndex,
    window_fingerprints,
    word_hashes,
    word_spans,
)
from salesmart.llm.texts import normalized_code_points
from tests.helpers import LARGE_DATA_CONF, settings, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    make_df_from_ddl,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = {
    length: generate_text(1000 + length, length) for length in (5, 14, 37, 60, 300)
}


def benchmark(spark, rows):
    return make_df_from_ddl(spark, "item_id long, text string", rows)


def surround_with_random_text(passage, seed=0):
    return f"{generate_text(seed, 80)} {passage} {generate_text(seed + 1, 80)}"


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(1)
    indexed = rng.integers(0, 2**64, 200, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, i % 12, replace=False))
        for i in range(2000)
    ]
    queries = np.tile(indexed, 10) ^ np.array(flip_masks, np.uint64)

    matches = HammingIndex(indexed, radius).within_radius(queries)

    assert set(zip(*matches)) == set(
        zip(*np.nonzero(np.bitwise_count(queries[:, None] ^ indexed) <= radius))
    )


@pytest.mark.parametrize("sizes", [(1, 6, 255), (7, 300)])
def test_sliding_fingerprints_match_per_window_simhash(sizes):
    hashes = np.random.default_rng(2).integers(0, 2**64, 900, np.uint64) | np.uint64(1)
    bits = hashes[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)

    for size, actual in window_fingerprints(hashes, sizes):
        majority_masks = [
            2 * bits[start : start + size].sum(axis=0) > size
            for start in range(901 - size)
        ]
        assert actual.tolist() == [
            sum(1 << int(bit) for bit in np.flatnonzero(mask))
            for mask in majority_masks
        ]


def test_word_hashes_are_position_independent_and_rarely_collide():
    text = f"{generate_text(5, 3000)} abaca acaba"
    code_points = normalized_code_points(text)
    pairs = set(zip(text.split(), word_hashes(code_points, word_spans(code_points)[0])))
    assert len(pairs) == len(set(text.split())) and len(
        {word_hash for _, word_hash in pairs}
    ) > 0.99 * len(pairs)


def test_finds_leak_spans_across_benchmark_blocks(spark):
    rows = [
        (length, surround_with_random_text(item, length))
        for length, item in BENCHMARK_ITEMS.items()
    ]
    rows += [
        (1, BENCHMARK_ITEMS[14]),
        (
            2,
            f"{generate_text(7, 4090)} {BENCHMARK_ITEMS[37]} {generate_text(8, 9000)} {BENCHMARK_ITEMS[37]}",
        ),
        (3, generate_text(9, 5000)),
    ]

    leaks = find_leaks(
        documents(spark, rows),
        benchmark(spark, BENCHMARK_ITEMS.items()),
        LeakSearchConfig(block_words=100),
    ).collect()

    assert sorted(leak[:2] for leak in leaks) == [
        (1, 14),
        (2, 37),
        (2, 37),
        *zip(BENCHMARK_ITEMS, BENCHMARK_ITEMS),
    ]
    for leak in leaks:
        assert (dict(rows)[leak.doc_id][leak.start : leak.end], leak.similarity) == (
            BENCHMARK_ITEMS[leak.item_id],
            1.0,
        )


def test_flags_near_duplicates_but_not_partial_shuffled_or_template_text(spark):
    words = BENCHMARK_ITEMS[60].split()
    template = generate_text(11, 44)
    items = [
        *BENCHMARK_ITEMS.items(),
        *((500 + n, f"{template} {generate_text(500 + n, 8)}") for n in range(20)),
    ]
    leaked = [
        ",\n".join(words).upper(),
        f"glued{BENCHMARK_ITEMS[37]}on",
        " ".join([*words[:30], "changed", *words[31:]]),
        items[-1][1],
    ]
    clean = [" ".join(words[:30]), " ".join(sorted(words)), template]
    halves = [(20, " ".join(words[:30])), (21, " ".join(words[30:]))]
    docs_df = documents(
        spark,
        [
            *(
                (n, surround_with_random_text(text, n))
                for n, text in enumerate(leaked + clean)
            ),
            *halves,
        ],
    ).coalesce(1)

    report_df = contamination_report(docs_df, benchmark(spark, items))

    assert values(report_df.filter("contaminated"), "doc_id", "item_ids") == [
        (0, [60]),
        (1, [37]),
        (2, [60]),
        (3, [519]),
    ]
    assert values(report_df.filter("NOT contaminated"), "doc_id") == [4, 5, 6, 20, 21]


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    items = [
        (None, BENCHMARK_ITEMS[14]),
        (1, BENCHMARK_ITEMS[37]),
        (1, BENCHMARK_ITEMS[37]),
        (2, None),
        (3, ""),
        (4, "One"),
    ]
    contaminated_rows = [
        (None, surround_with_random_text(BENCHMARK_ITEMS[14])),
        (9008, surround_with_random_text(BENCHMARK_ITEMS[37])),
        (9008, surround_with_random_text(BENCHMARK_ITEMS[37])),
    ]

    with settings(spark, LARGE_DATA_CONF):
        docs_df = with_conflicting_columns(
            documents(spark, [*EDGE_CASE_ROWS, *contaminated_rows])
        )
        clean_rows = values(
            drop_contaminated(
                docs_df, with_conflicting_columns(benchmark(spark, items))
            )
        )

    assert clean_rows == values(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    )


def test_handles_empty_inputs(spark):
    assert drop_contaminated(
        documents(spark, []), benchmark(spark, BENCHMARK_ITEMS.items())
    ).isEmpty()
    assert drop_contaminated(
        documents(spark, EDGE_CASE_ROWS), benchmark(spark, [])
    ).count() == len(EDGE_CASE_ROWS)
