"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995), computed from n-gram counts.

A byte is coded as eight binary decisions. Each decision has its own tree, whose nodes are the contexts of 0 to `depth`
preceding bytes. Each node averages its Krichevsky-Trofimov (KT) estimate with the product of its children's weighted
probabilities. This mixes all depths exactly, and depends only on the counts, not on the order of observations.

Subtrees under different two-byte contexts are independent, so they are distributed across Spark tasks. Only the top
two levels, at most 65,535 nodes, are combined on the driver.

An n-gram is packed into an integer, with the coded byte most significant and the oldest context byte least
significant. A node is an n-gram whose coded byte is replaced by a leading one followed by the bits decided so far.
Dropping its least significant byte gives its parent.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, shiftright

from salesmart.llm.rows import one_group_per_task

SUBTREE_DEPTH = 2
MAX_DEPTH = 6
_GRAM_BATCH_SIZE = 100_000
_LOG_HALF = math.log(0.5)


class _Level(NamedTuple):
    """The sorted nodes at one tree depth, with their counts of zeros and ones.

    `weighted` is each node's log weighted probability, and `own_share` is the fraction of that probability
    contributed by the node's own KT estimate.
    """

    nodes: np.ndarray
    counts: np.ndarray
    weighted: np.ndarray
    own_share: np.ndarray | None = None

    @classmethod
    def of_leaves(cls, nodes: np.ndarray, counts: np.ndarray) -> "_Level":
        nodes, (zeros, ones) = _sums_by(nodes, *counts)
        return cls(
            nodes,
            np.stack([zeros, ones]),
            _kt_log_probability(zeros, ones),
            np.ones(len(nodes)),
        )

    def parents(self) -> "_Level":
        nodes, (zeros, ones, children_log_prob) = _sums_by(
            self.nodes >> 8, *self.counts, self.weighted
        )
        kt_log_prob = _kt_log_probability(zeros, ones)
        log_sum = np.logaddexp(kt_log_prob, children_log_prob)
        return _Level(
            nodes,
            np.stack([zeros, ones]),
            _LOG_HALF + log_sum,
            np.exp(kt_log_prob - log_sum),
        )

    def predict(
        self, nodes: np.ndarray, bits: np.ndarray, child_probs: np.ndarray
    ) -> np.ndarray:
        """Return each bit's probability, mixing its node's KT estimate with the prediction from deeper contexts."""
        indices = np.searchsorted(self.nodes, nodes)
        estimate = (self.counts[bits, indices] + 0.5) / (
            self.counts[0, indices] + self.counts[1, indices] + 1
        )
        return child_probs + self.own_share[indices] * (estimate - child_probs)


def code_lengths(ngrams: DataFrame, depth: int) -> DataFrame:
    """Compute the code length in `bits` of each n-gram's last byte.

    `ngrams` should be a materialized table of distinct `gram` values and their training `count`, which may be zero.
    A task holds a few subtrees at a time, each with at most 256 ** (depth - 1) n-grams.
    """
    if not SUBTREE_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"The depth must be from {SUBTREE_DEPTH} to {MAX_DEPTH}")
    recent_bytes = shiftright("gram", 8 * (depth - SUBTREE_DEPTH)).bitwiseAND(
        256**SUBTREE_DEPTH - 1
    )
    num_buckets = max(
        math.ceil(ngrams.count() / _GRAM_BATCH_SIZE),
        ngrams.sparkSession.sparkContext.defaultParallelism,
    )
    bucketed_df = ngrams.select(
        "gram", "count", pmod(F.hash(recent_bytes), lit(num_buckets)).alias("grove")
    )
    subtrees = one_group_per_task(bucketed_df, "grove", num_buckets)

    def compute_roots(bucket: pa.Table) -> pa.Table:
        root_levels = [levels[-1] for _, _, levels in _iter_bit_levels(bucket, depth)]
        columns = zip(
            *((root.nodes, *root.counts, root.weighted) for root in root_levels)
        )
        return pa.table(
            [*map(np.concatenate, columns)], ["node", "zeros", "ones", "weighted"]
        )

    top = _top_levels(
        subtrees.applyInArrow(
            compute_roots, "node long, zeros double, ones double, weighted double"
        )
    )

    def compute_code_lengths(bucket: pa.Table) -> pa.Table:
        lengths = np.zeros(len(bucket))
        for leaves, bits, levels in _iter_bit_levels(bucket, depth):
            probs = np.zeros(len(bucket))
            for height, level in enumerate([*levels, *top]):
                probs = level.predict(leaves >> 8 * height, bits, probs)
            lengths -= np.log2(probs)
        return pa.table({"gram": bucket["gram"], "bits": lengths})

    return subtrees.applyInArrow(compute_code_lengths, "gram long, bits double")


def _top_levels(roots: DataFrame) -> list[_Level]:
    """Build the one-byte and empty context levels. Spark first aggregates each set of siblings into a single node."""
    siblings = roots.groupBy(expr("node - node % 256 AS node")).sum(
        "zeros", "ones", "weighted"
    )
    nodes, zeros, ones, weighted = (
        column.to_numpy() for column in siblings.toArrow().columns
    )
    one_byte_level = _Level(nodes, np.stack([zeros, ones]), weighted).parents()
    return [one_byte_level, one_byte_level.parents()]


def _iter_bit_levels(
    bucket: pa.Table, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, list[_Level]]]:
    """For each bit position, yield every n-gram's leaf and bit, and the levels from the leaves to the subtree roots."""
    ngrams = bucket["gram"].to_numpy()
    counts = bucket["count"].to_numpy()
    coded_byte, context = np.divmod(ngrams, 256**depth)
    for remaining_bits in range(8, 0, -1):
        leaves = (coded_byte + 256 >> remaining_bits) * 256**depth + context
        bits = coded_byte >> remaining_bits - 1 & 1
        levels = [
            _Level.of_leaves(leaves, np.stack([counts * (1 - bits), counts * bits]))
        ]
        for _ in range(depth - SUBTREE_DEPTH):
            levels.append(levels[-1].parents())
        yield leaves, bits, levels


def _sums_by(
    keys: np.ndarray, *values: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    unique_keys, group_ids = np.unique(keys, return_inverse=True)
    return unique_keys, [
        np.bincount(group_ids, column, len(unique_keys)) for column in values
    ]


def _kt_log_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with these counts."""
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1)
        - 2 * math.lgamma(0.5)
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in unique_values.tolist()])[inverse]
