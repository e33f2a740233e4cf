"""Score documents by how well a context-tree model of the corpus compresses them.

Garbled or foreign text costs many bits per byte, and boilerplate very few. Texts are normalized by lowercasing A-Z,
collapsing whitespace and appending an end-of-text marker. A unigram model with add-one smoothing over the same tokens
serves as a baseline. The models keep every n-gram and word in the corpus, with no pruning or hashing.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from salesmart.llm.context_tree import code_lengths
from salesmart.llm.expressions import sanitized_text
from salesmart.llm.feature_sums import Feature, count_features, sum_over_features
from salesmart.llm.texts import byte_windows
from salesmart.session import materialize

# Neither marker can occur in a text after case and whitespace normalization.
_END_TOKEN, _END_BYTE = "END", b"\n"


def score_documents(
    docs: DataFrame,
    learn_from: Column | bool = True,
    depth: int = 4,
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Train on the rows where `learn_from` is true, with contexts of up to `depth` bytes, and score every row.

    Returns `doc_id`, `held_out`, `score` (the text's log10 probability) and `bits_per_byte`. The baseline adds
    `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, and its own log10 probability `base_score`.

    A null or empty text is scored as just the end marker. Long texts are not truncated. Duplicate rows are each
    trained on and returned, ids may be null, and rows where `learn_from` is null are held out. With no training data,
    each byte costs 8 bits. Empty input returns no rows, and other columns are ignored. Each task holds about
    `block_bytes` of text.
    """
    texts = docs.select(
        "doc_id",
        lit(learn_from).eqNullSafe(True).alias("counted"),
        sanitized_text().alias("text"),
    )
    ngram_feature = Feature(
        "gram", "long", partial(_byte_ngrams, depth=depth), bytes_at_once=1 << 20
    )
    word_feature = Feature("word", "string", _tokenize, bytes_at_once=4 << 20)

    ngram_bits = materialize(
        code_lengths(materialize(count_features(texts, ngram_feature)), depth)
    )
    vocabulary = materialize(count_features(texts, word_feature))
    train_tokens, vocab_size = vocabulary.selectExpr(
        "coalesce(sum(count), 0)", "count_if(count > 0)"
    ).first()
    word_terms = vocabulary.selectExpr(
        "word",
        "1L AS n_tokens",
        "bigint(count > 0) AS n_known",
        "log10(count + 1) AS log_counts",
    )

    ngram_terms = ngram_bits.selectExpr("*", "1L AS n_bytes")
    sums = sum_over_features(
        texts, [(ngram_feature, ngram_terms), (word_feature, word_terms)], block_bytes
    )
    return sums.select(
        "doc_id",
        (~col("counted")).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(train_tokens).cast("long").alias("train_tokens"),
        (
            col("log_counts")
            - col("n_tokens") * math.log10(train_tokens + vocab_size + 1)
        ).alias("base_score"),
        (col("bits") * -math.log10(2)).alias("score"),
        (col("bits") / col("n_bytes")).alias("bits_per_byte"),
    )


def _tokenize(texts: pa.Array) -> pa.Array:
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), _END_TOKEN, " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))


def _byte_ngrams(texts: pa.Array, depth: int) -> pa.Array:
    """Return each byte of each normalized text with its preceding context, left-padded with end markers."""
    words = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(pc.ascii_lower(texts).cast(pa.string()))
    )
    normalized = pc.binary_join(words, " ").cast(pa.binary()).to_pylist()
    ngrams = [
        byte_windows(_END_BYTE * depth + text + _END_BYTE, depth + 1)
        for text in normalized
    ]
    return pa.LargeListArray.from_arrays(
        np.cumsum([0, *map(len, ngrams)]), np.concatenate(ngrams)
    )
