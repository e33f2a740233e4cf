"""Detect benchmark contamination in documents.

Each document is scanned with item-sized sliding windows and a stride of one word. A window is a candidate if its
SimHash is within a Hamming radius of an item's, and is then verified by exact weighted shingle containment. Shingles
are IDF-weighted across items, so a shared prompt template contributes little. Matching ignores case, punctuation and
whitespace.

The benchmark is sent to tasks in blocks of bounded size. Each block takes one corpus scan, with no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    log1p,
    map_from_entries,
    sort_array,
    struct,
)

from salesmart.llm.expressions import sanitized_text
from salesmart.llm.hamming_index import (
    HammingIndex,
    window_fingerprints,
    word_hashes,
    word_spans,
)
from salesmart.llm.rows import row_key, exclude_rows
from salesmart.llm.texts import (
    code_points_to_text,
    normalized_code_points,
    normalized_words,
    iter_text_batches,
)
from salesmart.operators.joins import lookup_join
from salesmart.operators.ranking import with_running_totals
from salesmart.session import materialize

_MATCHES_SCHEMA = (
    "array<struct<item: bigint, start: bigint, end: bigint, similarity: double>>"
)
_WINDOW_BATCH_SIZE = 4096


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak detection settings. Verbatim items are always found; a larger `radius` improves recall on edited ones.

    Each block contains the items that start within one span of `block_words` words of the benchmark.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 7
    block_words: int = 250_000

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.min_similarity <= 1
            or self.radius < 0
            or self.block_words < 1
        ):
            raise ValueError(f"Not a usable search: {self}")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row per leaked passage: `doc_id`, `item_id`, `start` and `end` (in code points), and `similarity`.

    `benchmark` must have `item_id` and `text`. Null or empty documents never match, nor do items that are null or
    shorter than a shingle. Long texts are not truncated. Among overlapping windows for an item, the most similar is
    returned, with ties going to the first. Documents are deduplicated, as are items with the same words (keeping the
    lowest id). Ids may be null, other columns are ignored, and empty input returns no rows.
    """
    leaks = _find_leaks_by_key(docs.select("doc_id", "text"), benchmark, config)
    return leaks.select(
        col("key.id").alias("doc_id"), "item_id", "start", "end", "similarity"
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return each row's `doc_id` with that id's `contaminated` flag, sorted `item_ids` and maximum `similarity`."""
    doc_key = struct("doc_id").alias("document")
    leaks_by_doc = (
        find_leaks(docs, benchmark, config)
        .groupBy(doc_key)
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("similarity").alias("similarity"),
        )
    )
    return lookup_join(
        docs.select(doc_key), materialize(leaks_by_doc), "document"
    ).select(
        "document.doc_id",
        isnotnull("similarity").alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("similarity", lit(0.0)).alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the rows of `docs` in which `find_leaks` finds no leak, keeping all columns."""
    return exclude_rows(docs, _find_leaks_by_key(docs, benchmark, config))


def window_size(item_words: int) -> int:
    """Return the window size for an item: its word count minus the boundary words, rounded down by less than 20%.

    The first and last words are excluded because they may merge with surrounding text. Rounding limits the scan to
    four window sizes per doubling. It loses no matches, because every window of that size in the item is indexed.
    """
    inner_words = max(item_words - 2, 1)
    dropped_bits = max(inner_words.bit_length() - 3, 0)
    return inner_words >> dropped_bits << dropped_bits


class _Item(NamedTuple):
    number: int
    words: list[str]
    weights: dict[str, float]


class _Match(NamedTuple):
    item: int
    start: int
    end: int
    similarity: float


def _find_leaks_by_key(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    items = _with_shingle_weights(benchmark, config.shingle_words)
    block_id = expr(f"item DIV {config.block_words}")
    max_block_id = items.agg(F.max(block_id)).first()[0] or 0
    block_matches = [
        _scan(docs, items.filter(block_id == i), config)
        for i in range(max_block_id + 1)
    ]
    matches = lookup_join(
        reduce(DataFrame.unionByName, block_matches),
        items.select("item", "item_id"),
        "item",
        "inner",
    )
    return matches.select("key", "item_id", "start", "end", "similarity").distinct()


def _with_shingle_weights(benchmark: DataFrame, width: int) -> DataFrame:
    """Deduplicate items and add their shingle IDF `weights`. `item` is the total word count of all preceding items."""
    tokenized = benchmark.select(
        "item_id", normalized_words(sanitized_text()).alias("words")
    ).filter(F.size("words") >= width)
    deduplicated = materialize(
        tokenized.groupBy("words").agg(F.min("item_id").alias("item_id"))
    )
    cumulative = with_running_totals(deduplicated, ["words"], {"seen": F.size("words")})
    items = materialize(
        cumulative.selectExpr("seen - size(words) AS item", "item_id", "words")
    )
    shingles_sql = f"transform(sequence(1, size(words) - {width - 1}), at -> array_join(slice(words, at, {width}), ' '))"
    shingles = items.select(
        "item", explode(array_distinct(expr(shingles_sql))).alias("shingle")
    )
    idf = shingles.groupBy("shingle").agg(
        log1p(items.count() / count("*")).alias("weight")
    )
    entries = sort_array(collect_list(struct("shingle", "weight")))
    weights = (
        lookup_join(shingles, idf, "shingle")
        .groupBy("item")
        .agg(map_from_entries(entries).alias("weights"))
    )
    return materialize(items.join(weights, "item"))


def _scan(docs: DataFrame, block: DataFrame, config: LeakSearchConfig) -> DataFrame:
    items = [_Item(*row) for row in block.select("item", "words", "weights").collect()]

    @arrow_udf(_MATCHES_SCHEMA)
    def find_matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _Matcher(items, config)
        match_type = pa.struct(
            zip(_Match._fields, [pa.int64(), pa.int64(), pa.int64(), pa.float64()])
        )
        for texts in batches:
            results = [
                matches
                for chunk in iter_text_batches(texts, 1 << 17)
                for matches in matcher.matches(chunk.to_pylist())
            ]
            yield pa.array(results, pa.list_(match_type))

    return materialize(
        docs.select(row_key(docs), inline(find_matches(sanitized_text())))
    )


class _Matcher:
    """Matches texts against a block of benchmark items indexed by their window fingerprints."""

    def __init__(self, items: Sequence[_Item], config: LeakSearchConfig):
        self.items, self.search = items, config
        fingerprints = defaultdict(list)
        origins = defaultdict(list)
        for item_idx, item in enumerate(items):
            code_points = normalized_code_points(" ".join(item.words))
            hashes = word_hashes(code_points, word_spans(code_points)[0])
            for size, windows in window_fingerprints(
                hashes, [window_size(len(hashes))]
            ):
                fingerprints[size].append(windows)
                origins[size] += [(item_idx, offset) for offset in range(len(windows))]
        self.indexes = {
            size: HammingIndex(np.concatenate(fingerprints[size]), config.radius)
            for size in origins
        }
        self.origins = {size: np.array(origins[size]) for size in origins}

    def matches(self, texts: Sequence[str]) -> list[list[_Match]]:
        """Return the matches per text. Texts are concatenated for the scan, and candidates are clipped to their text."""
        code_points = normalized_code_points(" ".join(texts))
        starts, ends = word_spans(code_points)
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        word_offsets = np.searchsorted(starts, text_starts)

        results = [[] for _ in texts]
        for text_idx, item_idx, start_word in sorted(
            set(self._candidates(word_hashes(code_points, starts), word_offsets))
        ):
            item = self.items[item_idx]
            start = starts[max(start_word, word_offsets[text_idx])]
            end = ends[
                min(start_word + len(item.words), word_offsets[text_idx + 1]) - 1
            ]
            similarity = self._similarity(
                item, code_points_to_text(code_points[start:end]).split()
            )
            if similarity >= self.search.min_similarity:
                offset = text_starts[text_idx]
                _add_or_replace_match(
                    results[text_idx],
                    _Match(item.number, start - offset, end - offset, similarity),
                )
        return results

    def _candidates(
        self, hashes: np.ndarray, word_offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (index of the text at the window's midpoint, item index, implied start word) per candidate window."""
        batch_words = _WINDOW_BATCH_SIZE + max(self.indexes, default=1) - 1
        for start in range(0, len(hashes), _WINDOW_BATCH_SIZE):
            for size, windows in window_fingerprints(
                hashes[start : start + batch_words], self.indexes
            ):
                query_idx, match_idx = self.indexes[size].within_radius(
                    windows[:_WINDOW_BATCH_SIZE]
                )
                if len(query_idx):
                    item_idx, offsets = self.origins[size][match_idx].T
                    text_idx = (
                        np.searchsorted(
                            word_offsets, start + query_idx + size // 2, "right"
                        )
                        - 1
                    )
                    yield from zip(
                        text_idx.tolist(),
                        item_idx.tolist(),
                        (start + query_idx - offsets).tolist(),
                    )

    def _similarity(self, item: _Item, words: Sequence[str]) -> float:
        """Return weighted shingle containment, rounded so floating-point error cannot drop a match at the threshold."""
        window_shingles = set(
            map(
                " ".join,
                zip(*(words[start:] for start in range(self.search.shingle_words))),
            )
        )
        matched_weight = sum(
            weight
            for shingle, weight in item.weights.items()
            if shingle in window_shingles
        )
        return round(matched_weight / sum(item.weights.values()), 12)


def _add_or_replace_match(matches: list[_Match], new_match: _Match) -> None:
    if (
        not matches
        or matches[-1].item != new_match.item
        or matches[-1].end <= new_match.start
    ):
        matches.append(new_match)
    elif matches[-1].similarity < new_match.similarity:
        matches[-1] = new_match
