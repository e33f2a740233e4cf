"""Texts as arrays inside tasks: slices of bounded size, byte windows, and folded case and punctuation."""

import unicodedata
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array_remove, arrow_udf, split

SPACE = ord(" ")


def normalized_words(text: Column) -> Column:
    """The runs of letters, marks and digits in a text that is not null, in lower case."""

    @arrow_udf("string")
    def folded(texts: pa.Array) -> pa.Array:
        return pa.array(normalize_texts(texts), pa.string())

    return array_remove(split(folded(text), " "), "")


def iter_text_batches(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """Consecutive runs of whole texts of about `size` bytes, which keep a task's working arrays small."""
    lengths = pc.binary_length(texts).to_numpy() + 1
    run = (np.cumsum(lengths) - lengths) // size
    for start, end in pairwise([*np.flatnonzero(np.diff(run, prepend=-1)), len(texts)]):
        yield texts[start:end]


def byte_windows(data: bytes, width: int) -> np.ndarray:
    """Every run of `width` bytes, 7 at most, as an integer whose highest byte is the run's last."""
    count = max(0, len(data) - width + 1)
    return np.ndarray(count, "<i8", data + bytes(8), strides=(1,)) & (
        (1 << 8 * width) - 1
    )


def normalized_code_points(text: str) -> np.ndarray:
    """The text's code points in lower case, with a space for all but letters, marks and digits. Offsets are kept."""
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    table = np.bincount(points).astype("<u4")
    present = np.flatnonzero(table)
    table[present] = [_normalize_char(chr(point)) for point in present]
    return table.take(points)


def normalize_texts(texts: pa.Array) -> Iterator[str]:
    """Each text as `folded_points` leaves it."""
    for part in iter_text_batches(texts, 1 << 18):
        originals = part.to_pylist()
        joined = code_points_to_text(normalized_code_points("".join(originals)))
        for start, end in pairwise(np.cumsum([0, *map(len, originals)])):
            yield joined[start:end]


def code_points_to_text(points: np.ndarray) -> str:
    return points.tobytes().decode("utf-32-le")


def _normalize_char(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LMN"
        else SPACE
    )
