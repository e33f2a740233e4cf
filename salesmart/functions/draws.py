"""Deterministic random values derived from a seed, a row key and the name of the draw.

`rand(seed)` depends on how rows are partitioned, so a retried task or a larger cluster would produce
different data. Hashing is independent of partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    element_at,
    expr,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

_MANTISSA_BITS = 53


@dataclass(frozen=True)
class KeyedRandom:
    """Generates random values for rows identified by the `key` column. Draws with different names are independent."""

    seed: int
    key: str

    def bits(self, name: str) -> Column:
        return xxhash64(lit(f"{self.seed}/{name}"), self.key)

    def uniform(self, name: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Return a random double from `low` (inclusive) to `high` (exclusive)."""
        mantissa = shiftrightunsigned(self.bits(name), 64 - _MANTISSA_BITS)
        return mantissa * ((high - low) / 2**_MANTISSA_BITS) + low

    def integer(self, name: str, low: int, high: int) -> Column:
        """Return a random bigint from `low` to `high`, inclusive."""
        return pmod(self.bits(name), lit(high - low + 1)) + low

    def cents(self, name: str, low: int, high: int) -> Column:
        """Return a random amount with two decimal places from `low` to `high`, inclusive."""
        return self.integer(name, low * 100, high * 100) * expr("0.01")

    def chance(self, name: str, probability: float) -> Column:
        return self.uniform(name) < probability

    def choice(self, name: str, values: Sequence[str]) -> Column:
        return element_at(
            lit(list(values)), self.integer(name, 1, len(values)).cast("int")
        )
