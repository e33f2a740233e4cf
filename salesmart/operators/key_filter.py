"""A distributed Bloom filter stored as a DataFrame, so it can be built and probed without fitting on one node.

Each row is a 256-bit block. An id hashes to one block and sets two bits in each of its four words
(a blocked Bloom filter; Putze, Sanders and Singler, 2007). Building is a grouped bitwise OR, and probing is
a join on the block number. At capacity it uses 2.5 bytes per id, with a false positive rate of about 0.2%.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or

IDS_PER_BLOCK = 16
_WORDS = ("word_0", "word_1", "word_2", "word_3")


@dataclass(frozen=True)
class KeyFilter:
    blocks: DataFrame
    block_count: int

    @classmethod
    def of(cls, df: DataFrame, key: str, capacity: int | None = None) -> "KeyFilter":
        """Build a filter from an id column. A `capacity` above the row count leaves room to add ids via `including`."""
        block_count = (
            df.count() if capacity is None else capacity
        ) // IDS_PER_BLOCK + 1
        return cls(_merge_masks(_bloom_masks(df, key, block_count)), block_count)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KeyFilter":
        blocks = spark.read.parquet(path)
        return cls(blocks, blocks.schema["block"].metadata["count"])

    def save(self, path: str) -> None:
        """Write the filter as Parquet to a new directory."""
        self.blocks.withMetadata("block", {"count": self.block_count}).write.parquet(
            path
        )

    def including(self, df: DataFrame, key: str) -> "KeyFilter":
        """Return a new filter with the given ids added, without rereading previously loaded ids."""
        new_masks = _bloom_masks(df, key, self.block_count).drop(key)
        return KeyFilter(
            _merge_masks(self.blocks.unionByName(new_masks)), self.block_count
        )

    def screen(self, df: DataFrame, key: str) -> DataFrame:
        """Return each distinct id with a `maybe_loaded` flag, which can have false positives but no false negatives."""
        probes = _bloom_masks(df.select(key).distinct(), key, self.block_count).alias(
            "asked"
        )
        all_bits_set = " AND ".join(
            f"(stored.{word} & asked.{word}) = asked.{word}" for word in _WORDS
        )
        joined = probes.join(self.blocks.alias("stored"), "block", "left")
        return joined.selectExpr(key, f"({all_bits_set}) IS TRUE AS maybe_loaded")


def _bloom_masks(df: DataFrame, key: str, block_count: int) -> DataFrame:
    """Compute each id's block number and bitmasks. Each bit position comes from a separate six bits of one hash."""

    def bit_mask_sql(index: int) -> str:
        return (
            f"shiftleft(1L, int(shiftright(xxhash64('bits', {key}), {6 * index}) & 63))"
        )

    words = (
        f"{bit_mask_sql(2 * index)} | {bit_mask_sql(2 * index + 1)} AS {word}"
        for index, word in enumerate(_WORDS)
    )
    return df.selectExpr(
        key, f"pmod(xxhash64('block', {key}), {block_count}) AS block", *words
    )


def _merge_masks(masks: DataFrame) -> DataFrame:
    return masks.groupBy("block").agg(*(bit_or(word).alias(word) for word in _WORDS))
