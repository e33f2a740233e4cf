"""Match toxicity cues (words, phrases and word prefixes) and mine them from labelled texts.

A cue consists of normalized words separated by single spaces. A trailing `*` makes it a prefix match.
"""

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    length,
    lit,
    when,
)

from salesmart.llm.texts import normalize_texts, normalized_words
from salesmart.session import materialize

STEM_LENGTHS = range(3, 9)
# Minimum fraction of a cue's occurrences that must be in examples labelled toxic.
MIN_PRECISION = 0.6


class CueFinder:
    """Aho-Corasick matcher that finds all cues in a single pass over a text."""

    def __init__(self, cues: Sequence[str]):
        self.automaton = ahocorasick.Automaton()
        for index, cue in enumerate(cues):
            self.automaton.add_word(
                f" {cue[:-1]}" if cue.endswith("*") else f" {cue} ", index
            )
        self.automaton.make_automaton()

    def counts(self, texts: pa.Array) -> Iterator[Counter]:
        """Yield the match counts for each text, keyed by cue index."""
        for text in normalize_texts(texts):
            yield (
                Counter(index for _, index in self.automaton.iter(f" {text} "))
                if self.automaton
                else Counter()
            )


def mine_cues(examples: DataFrame, max_cues: int) -> list[str]:
    """Return up to `max_cues` cues that predict toxicity, strongest first.

    `examples` is a bounded sample with a unique `example` id, `text` and a boolean `toxic`. Each distinct word in an
    example counts as one occurrence. Spark aggregates occurrences per word and prefix, and only candidates that are
    statistically significant after correcting for multiple comparisons are collected to the driver.
    """
    occurrences = examples.select(
        "example",
        "toxic",
        explode(array_distinct(normalized_words("text"))).alias("word"),
    )
    word_stats = materialize(
        occurrences.groupBy("word").agg(
            collect_list(when(col("toxic"), col("example"))).alias("examples"),
            count_if(~col("toxic")).alias("clean"),
        )
    )
    toxic_count, clean_count, num_tested = word_stats.selectExpr(
        "sum(size(examples))", "sum(clean)", "count_if(size(examples) > 0)"
    ).first()
    if not toxic_count or not clean_count:
        return []
    base_rate = toxic_count / (toxic_count + clean_count)
    min_llr = math.log(num_tested * len(STEM_LENGTHS))

    word_cues = word_stats.select(
        explode(_candidate_cues(col("word"))).alias("cue"), "*"
    )
    cue_counts = word_cues.groupBy("cue").agg(
        expr("sum(size(examples)) AS toxic"), expr("sum(clean) AS all_clean")
    )
    high_precision_cues = cue_counts.filter(
        expr("toxic / (toxic + all_clean)") > max(MIN_PRECISION, base_rate)
    )
    candidates = high_precision_cues.filter(
        col("toxic") * -math.log(base_rate) >= min_llr
    )
    toxic_occurrences = defaultdict(list)
    clean_counts = {}
    for row in word_cues.filter("size(examples) > 0").join(candidates, "cue").collect():
        toxic_occurrences[row.cue] += [(example, row.word) for example in row.examples]
        clean_counts[row.cue] = row.all_clean
    return _select_cues_greedily(
        toxic_occurrences, clean_counts, base_rate, min_llr, max_cues
    )


def _candidate_cues(word: Column) -> Column:
    stems = [
        when(length(word) >= size, concat(word.substr(1, size), lit("*")))
        for size in STEM_LENGTHS
    ]
    return array_compact(array(word, *stems))


def _select_cues_greedily(
    toxic_occurrences: dict[str, list[tuple[int, str]]],
    clean_counts: dict[str, int],
    base_rate: float,
    min_llr: float,
    max_cues: int,
) -> list[str]:
    """Greedily select cues by their remaining log-likelihood ratio, preferring the more specific cue on ties.

    Selecting a cue marks its occurrences as covered and halves the weight of other occurrences in the same examples.
    This quickly discounts the benign words of a toxic text that has many near duplicates.
    """
    covered, cues_per_example = set(), Counter()

    def compute_priority(cue: str) -> tuple:
        toxic_weight = math.fsum(
            0.5 ** cues_per_example[example]
            for example, word in toxic_occurrences[cue]
            if (example, word) not in covered
        )
        return (
            -_log_likelihood_ratio(toxic_weight, clean_counts[cue], base_rate),
            cue.endswith("*"),
            -len(cue),
            cue,
        )

    heap = sorted(map(compute_priority, toxic_occurrences))
    selected = []
    while heap and -heap[0][0] >= min_llr and len(selected) < max_cues:
        cue = heap[0][-1]
        if (priority := compute_priority(cue)) != heap[0]:
            heapq.heapreplace(heap, priority)
            continue
        selected.append(heapq.heappop(heap)[-1])
        covered.update(toxic_occurrences[cue])
        cues_per_example.update({example for example, _ in toxic_occurrences[cue]})
    return selected


def _log_likelihood_ratio(
    toxic_count: float, clean_count: int, base_rate: float
) -> float:
    """Return the log-likelihood ratio of a cue's toxic rate against `base_rate`, or 0 if the rate is no higher."""
    rate = toxic_count / (toxic_count + clean_count) if toxic_count else 0.0
    if rate <= base_rate:
        return 0.0
    return toxic_count * math.log(rate / base_rate) + (
        clean_count * math.log((1 - rate) / (1 - base_rate)) if clean_count else 0.0
    )
