"""Document fingerprinting with context-triggered piecewise hashing (Kornblum, 2006).

A rolling hash splits a text into chunks, and each chunk is hashed to one signature character. Chunk boundaries depend
only on local content, so an edit changes only the corresponding characters, and the edit distance between two short
signatures is a proxy for that between the full texts. The fingerprint format is `size:signature:signature`, for block
sizes of `size` and `2 * size` bytes, so that texts of somewhat different lengths still have a block size in common.

Repetitive text triggers a boundary either constantly or never. Chunks therefore have a minimum and maximum length
(Muthitacharoen, Chen and Mazières, 2001), which keeps signatures short and represents every part of the text.
"""

from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    length,
    levenshtein,
    lit,
    split_part,
    when,
)

from salesmart.llm.texts import byte_windows

WINDOW_BYTES = 7
_BASE64_ALPHABET = f"{ascii_uppercase}{ascii_lowercase}{digits}+/"
# Fibonacci hashing: this odd multiplier (2**64 / golden ratio) mixes every byte of a window into the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTES_AT_ONCE = 1 << 20
# Maximum factor by which a chunk can be shorter or longer than the block size.
_SPREAD = 4


def fingerprint_documents(docs: DataFrame, target_chunks: int = 64) -> DataFrame:
    """Return `doc_id` and `fingerprint` for each row, without a shuffle.

    Null and empty texts produce `1::`, and identical texts produce identical fingerprints. Long texts are hashed in
    full. Null ids and duplicate rows are preserved, empty input returns no rows, and other columns are ignored.
    """
    return docs.select(
        "doc_id", fingerprint(col("text"), target_chunks).alias("fingerprint")
    )


def fingerprint(text: Column, target_chunks: int = 64) -> Column:
    """Fingerprint `text` at the smallest power-of-two block size expected to yield at most `target_chunks` chunks."""
    if target_chunks < 1:
        raise ValueError("A signature needs at least one piece")

    @arrow_udf("string")
    def piecewise_hash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(value.as_py() or b"", target_chunks) for value in texts],
            pa.string(),
        )

    return piecewise_hash(text.cast("binary"))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the highest normalized edit similarity (0 to 1) over the block sizes two fingerprints share.

    The result is 0 if they share no block size, and null if either is null. Unrelated texts score around 0.05 because
    some characters match by chance.
    """
    (left_size, left_fine, left_coarse), (right_size, right_fine, right_coarse) = (
        _parse_fingerprint(left),
        _parse_fingerprint(right),
    )
    return (
        when(
            left_size == right_size,
            greatest(
                _edit_similarity(left_fine, right_fine),
                _edit_similarity(left_coarse, right_coarse),
            ),
        )
        .when(left_size * 2 == right_size, _edit_similarity(left_coarse, right_fine))
        .when(left_size == right_size * 2, _edit_similarity(left_fine, right_coarse))
        .when(left_size != right_size, 0.0)
    )


def _parse_fingerprint(fingerprint: Column) -> tuple[Column, Column, Column]:
    size, fine, coarse = (
        split_part(fingerprint, lit(":"), lit(part)) for part in (1, 2, 3)
    )
    return size.cast("long"), fine, coarse


def _edit_similarity(left: Column, right: Column) -> Column:
    return 1 - levenshtein(left, right) / greatest(length(left), length(right), lit(1))


def _fingerprint(data: bytes, target_chunks: int) -> str:
    size = 1 << (max(len(data) - 1, 0) // target_chunks).bit_length()
    fine, coarse = _triggers(data, size)
    return f"{size}:{_signature(data, fine, size)}:{_signature(data, coarse, 2 * size)}"


def _triggers(data: bytes, size: int) -> tuple[bytearray, bytearray]:
    """Return per-byte flags marking the rolling hash's trigger points for block sizes `size` and `2 * size`."""
    padded = bytes(WINDOW_BYTES - 1) + data
    fine, coarse = bytearray(), bytearray()
    for start in range(0, len(data), _BYTES_AT_ONCE):
        windows = byte_windows(
            padded[start : start + _BYTES_AT_ONCE + WINDOW_BYTES - 1], WINDOW_BYTES
        )
        rolling_hashes = windows.view(np.uint64) * _HASH_MULTIPLIER
        for flags, block_size in ((fine, size), (coarse, 2 * size)):
            flags += (rolling_hashes <= np.uint64((2**64 - 1) // block_size)).tobytes()
    return fine, coarse


def _signature(data: bytes, triggers: bytearray, size: int) -> str:
    min_length = max(size // _SPREAD, 1)
    max_length = size * _SPREAD
    chars, start = [], 0
    while start < len(data):
        trigger = triggers.find(1, start + min_length - 1, start + max_length)
        end = start + max_length if trigger < 0 else trigger + 1
        chars.append(
            _BASE64_ALPHABET[
                xxhash.xxh64_intdigest(data[start:end]) % len(_BASE64_ALPHABET)
            ]
        )
        start = end
    return "".join(chars)
