"""A common interface to `tokenizers` and SentencePiece. Neither backend adds special tokens, truncates or pads."""

import os
from array import array
from collections.abc import Sequence
from itertools import compress, repeat
from operator import is_
from typing import NamedTuple

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

_SPACE_PIECE = "▁"
_PROBE_TEXT = "It's  3.50,\tor\n\n é ... 'll do"
# Approximate Python overhead per cache entry, in addition to the word's bytes and token IDs.
_BYTES_PER_ENTRY = 120
_MAX_CACHE_BYTES = 128 << 20
_MAX_RUN_LENGTH = 256


class Tokens(NamedTuple):
    """A text's token IDs, with each token's code point offsets and word index."""

    ids: Sequence[int]
    offsets: Sequence[tuple[int, int]]
    words: Sequence[int]


class JsonVocabulary:
    """A vocabulary loaded from a `tokenizers` JSON definition. Its pre-tokenizer determines word boundaries."""

    def __init__(self, definition: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.longest_special = max(
            (len(token.content) for token in added_tokens), default=0
        )

    def ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def tokens(self, text: str) -> Tokens:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return Tokens(encoding.ids, encoding.offsets, encoding.word_ids)


class SentencePieceVocabulary:
    """A SentencePiece model. Each run of spaces starts a word, unless any piece in the model spans such a boundary."""

    def __init__(self, definition: bytes):
        self._processor = SentencePieceProcessor(model_proto=definition)
        pieces = self._processor.id_to_piece(list(range(len(self._processor))))
        splits_on_whitespace = not any(
            _SPACE_PIECE in piece.lstrip(_SPACE_PIECE) for piece in pieces
        )
        self._opens_word = np.array(
            [
                splits_on_whitespace and piece.startswith(_SPACE_PIECE)
                for piece in pieces
            ]
        )
        self._is_space = np.array([piece.endswith(_SPACE_PIECE) for piece in pieces])
        self.longest_special = 0

    def ids(self, texts: list[str]) -> list[list[int]]:
        return self._processor.encode(texts, num_threads=1)

    def tokens(self, text: str) -> Tokens:
        encoding = self._processor.encode(text, out_type="offset_mapping")
        ids = np.array(encoding["ids"], np.int32)
        is_word_start = self._opens_word[ids]
        is_word_start[1:] &= ~self._is_space[ids[:-1]]
        return Tokens(ids, encoding["offsets"], is_word_start.cumsum())


class WhitespaceCachedVocabulary:
    """A caching wrapper that produces the same tokens several times faster.

    The wrapped vocabulary must discard whitespace and never use context across it. Text is split into words on ASCII
    whitespace, and each word is encoded once and cached. Texts with a very long word fall back to the wrapped
    vocabulary, which has finer word boundaries.
    """

    def __init__(self, vocabulary: JsonVocabulary | SentencePieceVocabulary):
        self._vocabulary = vocabulary
        self._packed_ids: dict[bytes, bytes] = {}
        self._room = _MAX_CACHE_BYTES
        self.longest_special = vocabulary.longest_special
        if list(self.ids([_PROBE_TEXT])[0]) != vocabulary.ids([_PROBE_TEXT])[0]:
            raise ValueError("This tokenizer's tokens depend on white space")

    def ids(self, texts: list[str]) -> list[Sequence[int]]:
        return [
            (
                self._joined(packed)
                if (packed := self._runs(text))
                else self._vocabulary.ids([text])[0]
            )
            for text in texts
        ]

    def tokens(self, text: str) -> Tokens:
        if not (packed := self._runs(text)):
            return self._vocabulary.tokens(text)
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        is_space = (code_points == 32) | (code_points >= 9) & (code_points <= 13)
        spans = np.flatnonzero(np.diff(is_space, prepend=True, append=True)).reshape(
            -1, 2
        )
        word_ids = np.repeat(
            np.arange(len(packed)),
            np.fromiter(map(len, packed), int) // np.dtype(np.intc).itemsize,
        )
        return Tokens(self._joined(packed), spans[word_ids], word_ids)

    def _runs(self, text: str) -> list[bytes] | None:
        """Return the packed token IDs of each whitespace-delimited word, or None if any word is too long."""
        words = text.encode().split()
        if self._room < 0:
            self._packed_ids, self._room = {}, _MAX_CACHE_BYTES
        packed = list(map(self._packed_ids.get, words))
        miss_indices = list(compress(range(len(words)), map(is_, packed, repeat(None))))
        new_words = list({words[index] for index in miss_indices})
        if max(map(len, new_words), default=0) > _MAX_RUN_LENGTH:
            return None
        new_packed = [
            array("i", ids).tobytes()
            for ids in self._vocabulary.ids([word.decode() for word in new_words])
        ]
        self._packed_ids.update(zip(new_words, new_packed))
        self._room -= sum(map(len, new_words + new_packed)) + _BYTES_PER_ENTRY * len(
            new_words
        )
        for index in miss_indices:
            packed[index] = self._packed_ids[words[index]]
        return packed

    @staticmethod
    def _joined(packed: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(packed), np.intc)


VOCABULARY_BY_SUFFIX = {".json": JsonVocabulary, ".model": SentencePieceVocabulary}
