"""Detect near-duplicate documents with SimHash, using pigeonhole blocking to find all similar fingerprints.

Two fingerprints that differ in at most k bits differ in at most k blocks. For some choice of k excluded blocks they
therefore agree on the rest and match in an equi-join (Manku, Jain and Das Sarma, 2007). Fingerprints are deduplicated
before that join. Oversized buckets are split on their unmasked bits before the self-join, which loses no matches.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    struct,
)

from salesmart.llm.expressions import sanitized_text
from salesmart.llm.rows import bucket_index, fetch_rows, long_array, row_key
from salesmart.operators.components import connected_components
from salesmart.operators.joins import lookup_join
from salesmart.session import materialize

SHINGLE_SEED = 42
_HASHES_AT_ONCE = 1 << 15


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings. Shingles have `shingle_words` words, and fingerprints match within `max_distance` bits.

    The other two settings affect performance only. A join key has `key_blocks` blocks: by default 3 of 5, or 38 bits,
    which keeps random collisions rare among tens of billions of fingerprints. A bucket with more than `bucket_size`
    fingerprints is split further.
    """

    shingle_words: int = 3
    max_distance: int = 2
    key_blocks: int = 3
    bucket_size: int = 256

    def __post_init__(self):
        if self.shingle_words < 1 or self.max_distance < 0 or self.key_blocks < 1:
            raise ValueError(f"Not a usable SimHash: {self}")
        if self.bucket_size < 2**self.max_distance:
            raise ValueError(
                "Buckets cannot be split below 2 ** max_distance fingerprints"
            )

    def fingerprint(self, text: Column) -> Column:
        """Return the SimHash as a bigint: each bit is set if it is set in over half of the shingles' XXH64 hashes.

        Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than a shingle forms a single shingle,
        and a text with no words hashes to zero.
        """
        width = self.shingle_words

        @arrow_udf("long")
        def simhash(texts: pa.Array) -> pa.Array:
            encoded = texts.cast(pa.large_binary())
            return pa.array(
                [
                    _simhash_from_hashes(_shingle_hashes(value.as_py(), width))
                    for value in encoded
                ],
                pa.int64(),
            )

        return simhash(text)

    def narrower_masks(self, mask: int) -> list[int]:
        """Extend `mask` to more selective masks, such that similar fingerprints that agree on it agree on at least one."""
        unmasked_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
        num_blocks = self.max_distance + self.key_blocks
        blocks = [sum(unmasked_bits[block::num_blocks]) for block in range(num_blocks)]
        return [
            _to_signed_int64(~sum(excluded))
            for excluded in combinations(blocks, self.max_distance)
        ]


def near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its connected component).

    Null and empty texts have fingerprint zero and match like any other. Long texts are not truncated. Duplicate rows
    are each returned. Rows with null ids also match, and `component_id` is null only if no member has an id.
    Empty input returns no rows, and other columns are ignored.
    """
    grouped = _with_representatives(docs.select("doc_id", "text"), config)
    return grouped.select(
        col("key.id").alias("doc_id"),
        "fingerprint",
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Deduplicate each of the `near_duplicate_groups` to the single row with the smallest id, keeping all columns.

    Null ids sort last. Ties on id are broken by a content hash.
    """
    return fetch_rows(
        docs,
        _with_representatives(docs, config)
        .filter("key = leader")
        .select("key")
        .distinct(),
    )


def find_similar_pairs(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return all (`high`, `low`) pairs of the distinct `fingerprint` values within `max_distance`. Pairs may repeat."""
    buckets = reduce(DataFrame.unionByName, _candidate_buckets(fingerprints, config))
    high, low = (
        buckets.withColumnRenamed("fingerprint", side) for side in ("high", "low")
    )
    is_match = expr(f"low < high AND bit_count(high ^ low) <= {config.max_distance}")
    return high.join(low, ["mask", "bits"]).filter(is_match).select("high", "low")


def _candidate_buckets(
    fingerprints: DataFrame, config: SimHashConfig
) -> Iterator[DataFrame]:
    """Yield fingerprints in (`mask`, `bits`) buckets of size 2 to `bucket_size`. Every similar pair shares a bucket."""
    to_split, masks = fingerprints.select(
        "fingerprint", lit(0).cast("long").alias("mask")
    ), [0]
    while masks:
        child_masks = [config.narrower_masks(mask) for mask in masks]
        start = (bucket_index(masks, col("mask")) - 1) * len(child_masks[0]) + 1
        row_masks = F.slice(
            long_array([mask for group in child_masks for mask in group]),
            start,
            len(child_masks[0]),
        )
        entries = to_split.select("fingerprint", explode(row_masks).alias("mask"))
        if masks != [0]:
            entries = entries.distinct()
        entries = entries.withColumn("bits", expr("fingerprint & mask"))
        bucket_counts = materialize(
            entries.groupBy("mask", "bits").count().filter("count > 1")
        )
        members = materialize(
            lookup_join(
                entries,
                bucket_counts,
                ["mask", "bits"],
                "inner",
                spread_by="fingerprint",
            )
        )

        is_oversized = col("count") > config.bucket_size
        yield members.filter(~is_oversized).drop("count")
        to_split = members.filter(is_oversized)
        masks = sorted(
            row.mask
            for row in bucket_counts.filter(is_oversized)
            .select("mask")
            .distinct()
            .collect()
        )


def _with_representatives(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `leader` (the smallest key in its group, null ids last)."""
    hashed = materialize(
        docs.select(
            row_key(docs), config.fingerprint(sanitized_text()).alias("fingerprint")
        )
    )
    sort_key = struct(isnull("key.id").alias("nameless"), "key")
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("rows")
        )
    )

    components = connected_components(find_similar_pairs(distinct, config)).selectExpr(
        "node AS fingerprint", "group_id"
    )
    duplicates = distinct.join(components, "fingerprint", "left").filter(
        "rows > 1 OR group_id IS NOT NULL"
    )
    members = materialize(
        duplicates.withColumn("group_id", coalesce("group_id", "fingerprint"))
    )
    representatives = materialize(
        members.groupBy("group_id").agg(F.min("first")["key"].alias("leader"))
    )
    lookup = materialize(
        lookup_join(
            members.select("fingerprint", "group_id"), representatives, "group_id"
        ).drop("group_id")
    )
    return lookup_join(hashed, lookup, "fingerprint", spread_by="key").withColumn(
        "leader", coalesce("leader", "key")
    )


def _shingle_hashes(text: bytes, width: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(width, len(words))))
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED)),
        np.uint64,
    )


def _simhash_from_hashes(hashes: np.ndarray) -> int:
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + _HASHES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63
