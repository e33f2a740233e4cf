from statistics import mean

from pyspark.sql.functions import col

from salesmart.llm import piecewise_hashing
from salesmart.llm.piecewise_hashing import (
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    make_df_from_ddl,
    with_conflicting_columns,
)


def compute_similarities(spark, pairs):
    pairs_df = make_df_from_ddl(spark, "one string, other string", pairs)
    return [
        row[0]
        for row in pairs_df.select(
            fingerprint_similarity(fingerprint(col("one")), fingerprint(col("other")))
        ).collect()
    ]


def test_similarity_reflects_text_overlap(spark):
    pairs = [
        (
            generate_text(seed, 200 + 30 * seed),
            generate_text(100 + seed, 200 + 30 * seed),
        )
        for seed in range(30)
    ]

    insertion_scores = compute_similarities(
        spark, [(text, f"{text[:300]} new {text[300:]}") for text, _ in pairs]
    )
    half_overlap_scores = compute_similarities(
        spark,
        [
            (text, text[: len(text) // 2] + other[: len(text) // 2])
            for text, other in pairs
        ],
    )

    assert (
        min(insertion_scores) > 0.85
        and 0.4 < mean(half_overlap_scores) < 0.6
        and max(compute_similarities(spark, pairs)) < 0.2
    )


def test_repetitive_prefix_does_not_dominate_similarity(spark):
    prefixes = [(f"{generate_text(seed, 12)}\n" * 1000)[:12_000] for seed in range(100)]
    body = generate_text(500, 9000)[:36_000]
    other_body = generate_text(501, 9000)[:36_000]

    same_prefix_scores = compute_similarities(
        spark, [(prefix + body, prefix + other_body) for prefix in prefixes]
    )
    same_body_scores = compute_similarities(
        spark, [(prefix + body, other_body[:12_000] + body) for prefix in prefixes]
    )

    assert all(
        0 < prefix_score < body_score + 0.2 and prefix_score < 0.7
        for prefix_score, body_score in zip(same_prefix_scores, same_body_scores)
    )
    assert min(same_body_scores) > 0.35


def test_signature_length_stays_within_bounds_for_repetitive_text():
    for period in range(1, 200):
        block_size, fine_signature, _ = piecewise_hashing._fingerprint(
            (bytes(range(period)) * 2**14)[: 2**14], 64
        ).split(":")
        assert block_size == "256" and 16 <= len(fine_signature) <= 256


def test_signatures_are_compared_only_at_a_common_block_size(spark):
    cases = [
        ("4:abcd:xy", "4:abed:zz", 0.75),
        ("4:abcd:xy", "8:xz:q", 0.5),
        ("8:xz:q", "4:abcd:xy", 0.5),
        ("4:abcd:xy", "16:abcd:xy", 0.0),
        ("1::", "1::", 1.0),
        ("1::", "1:a:a", 0.0),
        (None, "1::", None),
    ]
    cases_df = make_df_from_ddl(
        spark, "one string, other string, expected double", cases
    )
    for row in cases_df.withColumn(
        "found", fingerprint_similarity(col("one"), col("other"))
    ).collect():
        assert row.found == row.expected


def test_handles_edge_cases_and_detects_change_at_end_of_long_text(spark):
    rows = [*EDGE_CASE_ROWS, (1, generate_text(9006, 60_000) + " and more")]

    fingerprints = [
        row.fingerprint
        for row in fingerprint_documents(
            with_conflicting_columns(documents(spark, rows))
        ).collect()
    ]

    assert fingerprints[:2] == ["1::", "1::"] and fingerprints[7] == fingerprints[8]
    assert (
        len(set(fingerprints)) == len({row[1] or "" for row in rows})
        and max(map(len, fingerprints)) < 280
    )


def test_chunk_boundaries_are_independent_of_hash_batch_size(monkeypatch):
    data = generate_text(4, 3000).encode()
    expected = piecewise_hashing._fingerprint(data, 64)
    monkeypatch.setattr(piecewise_hashing, "_BYTES_AT_ONCE", 10)
    assert piecewise_hashing._fingerprint(data, 64) == expected


def test_handles_empty_input(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []
