"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from salesmart.session import create_literal_df

SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wa é ñu".split()
# Names that collide with the operators' output or intermediate columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "_key _KEY_ _salt _ block copies count counted digest fingerprint gram item key label position row score shard "
    "signals size slot toxic verdict words a.b back`tick"
).split()


def make_df_from_ddl(
    spark: SparkSession, ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    return create_literal_df(spark, rows, StructType.fromDDL(ddl))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) or (doc_id, text, source) rows. The source defaults to "web"."""
    return make_df_from_ddl(
        spark,
        "doc_id long, text string, source string",
        ([*row, "web"][:3] for row in rows),
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def split_ascii_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
    )


# Covers nulls in every column, empty, blank and very long texts, special characters, and duplicate rows and ids.
EDGE_CASE_ROWS = [
    (9001, None, "web"),
    (9002, "", None),
    (9003, " \t\r\n\x0b\x0c", "web"),
    (9004, "One", ""),
    (9005, " ÉÀ İ\u00a0ß \x00 \x1c 漢字 😀\u2028END end ", None),
    (9006, generate_text(9006, 60_000), "books"),
    (9007, "x" * 100_000, "books"),
    (9008, generate_text(9008, 30), "web"),
    (9008, generate_text(9008, 30), "web"),
    (9008, generate_text(9009, 30), "web"),
    (None, generate_text(9010, 30), "web"),
    (None, None, None),
    (-(2**63), generate_text(9011, 30), "web"),
]
