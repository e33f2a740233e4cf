import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from salesmart.llm.context_tree import code_lengths
from salesmart.llm.feature_sums import Feature, sum_over_features
from salesmart.llm.lm_scoring import score_documents
from tests.helpers import LARGE_DATA_CONF, assert_same_rows, settings, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    split_ascii_words,
    documents,
    generate_text,
    make_df_from_ddl,
    with_conflicting_columns,
)

CONTEXT_DEPTH = 3


def get_bit_contexts(text):
    """Yield (bit prefix within the byte, preceding bytes in reverse order, bit) for each bit of the normalized text."""
    data = ("\n" * CONTEXT_DEPTH + " ".join(split_ascii_words(text)) + "\n").encode()
    for offset in range(CONTEXT_DEPTH, len(data)):
        bits = f"{data[offset]:08b}"
        yield from (
            (bits[:i], data[offset - CONTEXT_DEPTH : offset][::-1], int(bits[i]))
            for i in range(8)
        )


def weighted(events, depth=0):
    """Compute the context tree weighting (CTW) probability from its definition, using exact fractions."""
    kt_estimate = Fraction(1)
    bit_counts = [0, 0]
    children = defaultdict(list)
    for context, bit in events:
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * sum(bit_counts) + 2)
        bit_counts[bit] += 1
        children[context[depth : depth + 1]].append((context, bit))
    if depth == CONTEXT_DEPTH:
        return kt_estimate
    return (
        kt_estimate
        + math.prod(weighted(child, depth + 1) for child in children.values())
    ) / 2


def test_scores_match_reference_context_tree_weighting(spark):
    train_texts = ["abab abba ÉAB", "baba  abab\nab", "", "abab abba ÉAB"]
    held_out_texts = ["abba zz 😀", None]
    trees = defaultdict(list)
    for prefix, context, bit in (
        bit_context for text in train_texts for bit_context in get_bit_contexts(text)
    ):
        trees[prefix].append((context, bit))

    scored_df = score_documents(
        documents(spark, enumerate(train_texts + held_out_texts)),
        col("doc_id") < len(train_texts),
        CONTEXT_DEPTH,
    )

    for row, text in zip(
        sorted(scored_df.collect()), train_texts + held_out_texts, strict=True
    ):
        probs = [
            weighted([*trees[prefix], event]) / weighted(trees[prefix])
            for prefix, *event in get_bit_contexts(text)
        ]
        assert row.score == pytest.approx(sum(map(math.log10, probs)))
        assert row.bits_per_byte == pytest.approx(
            -8 * sum(map(math.log2, probs)) / len(probs)
        )


def test_byte_probabilities_sum_to_one_in_every_context(spark):
    rng = random.Random(1)
    contexts = [0x616263, 0x616264, 0x617878, 0x000000]
    counts = [
        (byte << 24 | ctx, rng.choice([0, 0, 1, 10**9]) * bool(ctx))
        for ctx in contexts
        for byte in range(256)
    ]

    code_lengths_df = code_lengths(
        make_df_from_ddl(spark, "gram long, count long", counts), CONTEXT_DEPTH
    )

    totals_df = code_lengths_df.groupBy(col("gram") % 2**24).agg(
        F.sum(F.pow(2, -col("bits")))
    )
    assert [total for _, total in totals_df.collect()] == pytest.approx(
        [1] * len(contexts)
    )


def test_edge_cases_match_unigram_baseline_and_garbled_text_has_higher_bits_per_byte(
    spark,
):
    garbled = "".join(random.Random(2).sample(generate_text(2, 300), 1000))
    rows = [*EDGE_CASE_ROWS, (1, generate_text(1, 300)), (2, garbled)]
    tokenized_docs = [
        (row[0], row[0] is None or row[0] < 9000, [*split_ascii_words(row[1]), None])
        for row in rows
    ]
    counts = Counter(
        token
        for _, held_out, tokens in tokenized_docs
        if not held_out
        for token in tokens
    )

    with settings(spark, LARGE_DATA_CONF):
        scored_rows = score_documents(
            with_conflicting_columns(documents(spark, rows)), col("doc_id") > 9000
        ).collect()

    def compute_unigram_metrics(tokens):
        base_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        return (
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            base_score,
        )

    expected = [
        (doc_id, held_out, *compute_unigram_metrics(tokens))
        for doc_id, held_out, tokens in tokenized_docs
    ]
    assert_same_rows([row[:6] for row in scored_rows], expected, tolerance=1e-9)
    bits_per_byte = {row.doc_id: row.bits_per_byte for row in scored_rows}
    assert 2 * bits_per_byte[1] < bits_per_byte[2] and all(
        -math.inf < row.score < 0 for row in scored_rows
    )


def test_heavily_duplicated_row_does_not_skew_block_sizes(spark):
    rows = [
        *((n, generate_text(n, 20)) for n in range(100)),
        *[(None, generate_text(0, 30))] * 3000,
        *[(5, generate_text(5, 20))] * 2,
    ]
    docs_df = make_df_from_ddl(spark, "doc_id long, text string", rows)

    def split_words_with_size_check(block):
        assert len(block) < 100
        return pc.ascii_split_whitespace(block)

    word_feature = Feature(
        "word", "string", split_words_with_size_check, bytes_at_once=1 << 30
    )
    vocab_df = docs_df.selectExpr("explode(split(text, ' ')) AS word").distinct()
    sums_df = sum_over_features(
        docs_df,
        [
            (
                word_feature,
                vocab_df.selectExpr("word", "bigint(length(word)) AS letters"),
            )
        ],
        100_000,
    )

    assert Counter(values(sums_df)) == Counter(
        (doc_id, len(text.replace(" ", ""))) for doc_id, text in rows
    )


def test_scores_eight_bits_per_byte_without_training_data(spark):
    (row,) = score_documents(
        documents(spark, [(1, "some text")]), learn_from=False
    ).collect()
    assert (row.train_tokens, row.base_score, row.bits_per_byte) == (
        0,
        0.0,
        pytest.approx(8),
    )


def test_handles_empty_input(spark):
    assert score_documents(documents(spark, [])).collect() == []
