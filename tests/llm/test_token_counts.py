import os
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from salesmart.llm.token_counts import Tokenization, _Encoder, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

TOKENIZERS = WORD_LEVEL, BYTE_LEVEL, PIECES = (
    "word_bpe_49k.json",
    "byte_bpe_50k.json",
    "piece_bpe_32k.model",
)
TOKENIZER_CONFIGS = [(WORD_LEVEL, True), *((name, False) for name in TOKENIZERS)]
EDGE_CASE_FRAGMENTS = [
    *(
        "word",
        " ",
        "  ",
        "\n",
        " " * 70,
        "'s",
        "'",
        "ll",
        "123",
        ".",
        "!!!",
        "Σ",
        "İ",
        "😀",
        "漢字",
        "x" * 90,
    ),
    *(
        "<|endoftext|>",
        "<|",
        "e",
        "\u0301",
        "\u0323" * 40,
        "\u1100",
        "\u1161",
        "\u11a8",
        " a b c d e f g h ",
        "\x1c",
    ),
]


@cache
def small_chunks(name, ignores_spacing=False):
    return _Encoder(
        Tokenization.from_file(
            name, chunk_chars=64, overlap_chars=8, ignores_spacing=ignores_spacing
        )
    )


@cache
def library(name):
    path = f"{os.environ['TOKENIZER_DIR']}/{name}"
    return (
        SentencePieceProcessor(model_file=path)
        if name == PIECES
        else Tokenizer.from_file(path)
    )


def encode_unchunked(name, text):
    if name == PIECES:
        return library(name).encode(text or "")
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name, ignores_spacing", TOKENIZER_CONFIGS)
@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), min_size=30, max_size=200).map(
        "".join
    )
)
def test_chunked_encoding_matches_unchunked_encoding(name, ignores_spacing, text):
    assert np.concatenate(
        [*small_chunks(name, ignores_spacing).spliced(text)]
    ).tolist() == encode_unchunked(name, text)


def test_chunk_overlap_grows_for_long_word_then_shrinks():
    text = f"{generate_text(1, 300)} {'xy' * 400} {generate_text(2, 3000)}"

    token_chunks = list(small_chunks(WORD_LEVEL).spliced(text))

    assert np.concatenate(token_chunks).tolist() == encode_unchunked(WORD_LEVEL, text)
    assert max(map(len, token_chunks[-20:])) < 200 < max(map(len, token_chunks))


@pytest.mark.parametrize("name, ignores_spacing", TOKENIZER_CONFIGS)
def test_edge_case_token_counts_match_reference_tokenizer(spark, name, ignores_spacing):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "".join(EDGE_CASE_FRAGMENTS)),
        (2, " ".join(EDGE_CASE_FRAGMENTS)),
    ]
    tokenization = Tokenization.from_file(name, ignores_spacing=ignores_spacing)

    actual = count_tokens(
        with_conflicting_columns(documents(spark, rows)), tokenization
    ).collect()

    assert actual == [
        (row[0], len((row[1] or "").encode()), len(encode_unchunked(name, row[1])))
        for row in rows
    ]


def test_encodes_very_long_and_empty_texts(spark):
    texts = [generate_text(3, 20_000), ""]
    encoded_df = documents(spark, enumerate(texts)).select(
        Tokenization.from_file(BYTE_LEVEL).ids(col("text"))
    )
    assert [row[0] for row in encoded_df.collect()] == [
        encode_unchunked(BYTE_LEVEL, text) for text in texts
    ]


def test_rejects_ignores_spacing_for_whitespace_sensitive_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        Tokenization.from_file(BYTE_LEVEL, ignores_spacing=True)


def test_handles_empty_input(spark):
    assert (
        count_tokens(documents(spark, []), Tokenization.from_file(WORD_LEVEL)).collect()
        == []
    )
