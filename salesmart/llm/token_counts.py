"""Exact token counts, with large documents encoded in overlapping chunks and spliced where their tokens match.

Tokenizing takes on the order of a hundred times the text's size in memory, so large documents must be chunked. Since
splitting changes nearby tokens, adjacent chunks overlap and are spliced at a provably stable boundary:

- Tokens never cross a word boundary, as defined by the tokenizer's own pre-tokenization.
- Pre-tokenization runs left to right and carries no state across word boundaries. Starting from a word that both
  chunks have at the same offsets, the right chunk splits as the left would have and, by induction, as the full text.
- That word is far enough from both chunk edges to be unaffected by a truncated special token or combining sequence.

If the overlap contains no such word, it is doubled until it does or the text ends.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, octet_length

from salesmart.llm.expressions import sanitized_text
from salesmart.llm.vocabularies import VOCABULARY_BY_SUFFIX, WhitespaceCachedVocabulary

# A chunk boundary affects the word it splits and, via lookahead or a reordered mark, at most the previous word.
_GUARD_WORDS = 2


@dataclass(frozen=True)
class Tokenization:
    """Tokenizer settings. `definition` is the content of a `tokenizers` .json file or a SentencePiece .model file.

    Set `ignores_spacing` if the tokenizer discards whitespace and never uses context across it. Each task then encodes
    each distinct word only once, which is several times faster. The setting is validated against a probe text.
    """

    definition: bytes = field(repr=False)
    suffix: str
    chunk_chars: int = 16_384
    overlap_chars: int = 256
    ignores_spacing: bool = False

    def __post_init__(self):
        if not 0 < 2 * self.overlap_chars <= self.chunk_chars:
            raise ValueError("A chunk must hold an overlap at either end")
        # Fail fast on the driver, rather than in every task, if `definition` or `ignores_spacing` is invalid.
        _Encoder(self)

    @classmethod
    def from_file(
        cls, name: str, directory: str | None = None, **options
    ) -> "Tokenization":
        """Load a tokenizer file on the driver only. `directory` defaults to the `TOKENIZER_DIR` env variable."""
        path = (
            Path(name)
            if Path(name).is_absolute()
            else Path(directory or os.environ["TOKENIZER_DIR"], name)
        )
        return cls(path.read_bytes(), path.suffix, **options)

    def count(self, text: Column) -> Column:
        """Return the token count of `text`, which must not be null."""

        @arrow_udf("long")
        def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _Encoder(self)
            for texts in batches:
                yield pa.array(
                    [sum(map(len, encoder.spliced(value.as_py()))) for value in texts],
                    pa.int64(),
                )

        return token_count(text)

    def ids(self, text: Column) -> Column:
        """Return the token ids of `text`, which must not be null."""

        @arrow_udf("array<int>")
        def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _Encoder(self)
            for texts in batches:
                yield pa.array(
                    [
                        np.concatenate([*encoder.spliced(value.as_py())])
                        for value in texts
                    ],
                    pa.list_(pa.int32()),
                )

        return token_ids(text)


def count_tokens(docs: DataFrame, tokenization: Tokenization) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes` (UTF-8) and `n_tokens`, exactly as if the text were encoded unchunked.

    Null and empty texts have zero bytes and tokens. Null ids and duplicate rows are preserved, empty input returns no
    rows, and other columns are ignored. No shuffle is required.
    """
    text = sanitized_text()
    n_bytes = octet_length(text).cast("long")
    return docs.select(
        "doc_id", n_bytes.alias("n_bytes"), tokenization.count(text).alias("n_tokens")
    )


@dataclass(frozen=True)
class _Chunk:
    """The tokens of `text[start:end]`. Word i has tokens `ids[edges[i]:edges[i + 1]]` and text offsets `spans[i]`."""

    start: int
    end: int
    ids: np.ndarray
    edges: np.ndarray
    spans: np.ndarray

    def words_within(self, low: int, high: int) -> dict[tuple, int]:
        """Map (*span, *token ids) to the first token index for each word between the offsets, except guard words."""
        word_indices = np.flatnonzero(
            (self.spans[:, 0] >= low) & (self.spans[:, 1] <= high)
        )[_GUARD_WORDS:-_GUARD_WORDS]
        return {
            (*self.spans[i], *self.ids[self.edges[i] : self.edges[i + 1]]): self.edges[
                i
            ]
            for i in word_indices
        }


class _Encoder:
    """Per-task tokenizer that encodes long texts in chunks."""

    def __init__(self, settings: Tokenization):
        self.settings = settings
        vocabulary = VOCABULARY_BY_SUFFIX[settings.suffix](settings.definition)
        self.vocabulary = (
            WhitespaceCachedVocabulary(vocabulary)
            if settings.ignores_spacing
            else vocabulary
        )

    def spliced(self, text: str) -> Iterator[np.ndarray]:
        """Yield token ids chunk by chunk. A text that fits in one chunk needs no splicing or offsets."""
        if len(text) <= self.settings.chunk_chars:
            yield np.asarray(self.vocabulary.ids([text])[0], np.int32)
            return
        stride = self.settings.chunk_chars - self.settings.overlap_chars
        left = self._chunk(text, 0, self.settings.chunk_chars)
        start_index = 0
        overlap = self.settings.overlap_chars
        while left.end < len(text):
            right = self._chunk(text, left.end - overlap, left.end + stride)
            if splice_point := self._seam(left, right):
                yield left.ids[start_index : splice_point[0]]
                left = right
                start_index = splice_point[1]
                overlap = self.settings.overlap_chars
            else:
                left = self._chunk(text, left.start, left.end + overlap)
                overlap = 2 * overlap
        yield left.ids[start_index:]

    def _seam(self, left: _Chunk, right: _Chunk) -> tuple[int, int] | None:
        """Return the token index in each chunk of their first shared stable word, or None if there is none."""
        margin = self.vocabulary.longest_special
        left_words, right_words = (
            chunk.words_within(right.start + margin, left.end - margin)
            for chunk in (left, right)
        )
        return next(
            (
                (index, right_words[word])
                for word, index in left_words.items()
                if word in right_words
            ),
            None,
        )

    def _chunk(self, text: str, start: int, end: int) -> _Chunk:
        tokens = self.vocabulary.tokens(text[start:end])
        offsets = np.array(tokens.offsets, np.int64).reshape(-1, 2) + start
        edges = np.flatnonzero(np.diff(tokens.words, prepend=-1, append=-2))
        spans = np.column_stack([offsets[edges[:-1], 0], offsets[edges[1:] - 1, 1]])
        return _Chunk(
            start, min(end, len(text)), np.array(tokens.ids, np.int32), edges, spans
        )
