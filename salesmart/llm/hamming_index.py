"""SimHash fingerprints of sliding word windows, and multi-index hashing for search within a Hamming radius.

A fingerprint is split into four 16-bit blocks. If two fingerprints differ in at most r bits, at least one block
differs in at most r // 4 (Norouzi, Punjani and Fleet, 2012). Each fingerprint is indexed under every value within that
distance of each of its blocks, so four table lookups find all fingerprints within the radius.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from salesmart.llm.texts import SPACE

_BLOCKS, _BLOCK_VALUES = 4, 1 << 16
_TABLE_OFFSETS = np.arange(_BLOCKS) * _BLOCK_VALUES
# Multipliers from the SplitMix64 finalizer.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def word_spans(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of non-space code points."""
    boundaries = np.flatnonzero(
        np.diff(code_points != SPACE, prepend=False, append=False)
    )
    return boundaries[::2], boundaries[1::2]


def word_hashes(code_points: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash per word by mixing each character with the previous one and summing."""
    chars = (code_points - SPACE).astype(np.uint64)
    chars[1:] *= chars[:-1] * _HASH_MULTIPLIERS[0] ^ _HASH_MULTIPLIERS[1]
    chars[:1] *= _HASH_MULTIPLIERS[1]
    hashes = np.add.reduceat(chars, starts)
    for multiplier in _HASH_MULTIPLIERS:
        hashes = (hashes ^ hashes >> np.uint64(31)) * multiplier
    return hashes ^ hashes >> np.uint64(31)


def window_fingerprints(
    hashes: np.ndarray, sizes: Iterable[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window size that fits the input, with the SimHash of every window of that many words.

    A window's 64 per-bit counts are the difference of two prefix sums. The counters are packed into machine words;
    any overflow from one counter into the next cancels out in the subtraction.
    """
    sizes = [size for size in sizes if size <= len(hashes)]
    count_dtype = np.min_scalar_type(max(sizes, default=0))
    bits = np.unpackbits(np.insert(hashes, 0, 0).view(np.uint8)).astype(
        count_dtype, copy=False
    )
    prefix_sums = bits.reshape(-1, 64).view(np.uint64).cumsum(axis=0)
    for size in sizes:
        bit_counts = (prefix_sums[size:] - prefix_sums[:-size]).view(count_dtype)
        yield size, np.packbits(bit_counts.ravel() > size // 2).view(np.uint64)


class HammingIndex:
    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _BLOCKS
        )
        buckets = (_bucket_indices(fingerprints)[:, None] ^ flip_masks).ravel()
        self.filed = np.argsort(buckets, kind="stable") // (_BLOCKS * len(flip_masks))
        self.sizes = np.bincount(buckets, minlength=_BLOCKS * _BLOCK_VALUES).astype(
            np.int32
        )
        self.ends = self.sizes.cumsum(dtype=np.int32)
        self.occupied = self.sizes > 0

    def within_radius(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of all pairs within the radius. A pair may appear up to four times."""
        buckets = _bucket_indices(queries)
        probes = np.flatnonzero(self.occupied.take(buckets))
        buckets = buckets[probes]
        sizes = self.sizes[buckets]
        query_idx = np.repeat(probes // _BLOCKS, sizes)
        candidate_idx = self.filed[
            np.repeat(self.ends[buckets] - sizes.cumsum(), sizes)
            + np.arange(len(query_idx))
        ]
        is_match = (
            np.bitwise_count(queries[query_idx] ^ self.fingerprints[candidate_idx])
            <= self.radius
        )
        return query_idx[is_match], candidate_idx[is_match]


def _bucket_indices(fingerprints: np.ndarray) -> np.ndarray:
    return (fingerprints.view(np.uint16).reshape(-1, _BLOCKS) + _TABLE_OFFSETS).ravel()
