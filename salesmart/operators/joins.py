"""Many-to-one joins that handle large lookup tables and skewed join keys."""

import json
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    from_json,
    lit,
    map_from_entries,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from salesmart.functions.ids import isin_ids
from salesmart.operators.partitioning import repartition_by_key
from salesmart.session import materialize

# A key must exceed this fraction of the rows to be hot, which limits the number of hot keys to 1,000.
HOT_KEY_THRESHOLD = 0.001
# A sketch tracking this many keys estimates each frequency to within a quarter of `HOT_KEY_THRESHOLD`.
_SKETCHED_KEYS = 10_000
# Salts are hash-partitioned, so with only one per task some tasks would get several and others none.
_SALTS_PER_TASK = 8
_SALT = "_salt"
_MAX_KEY_RANGES = 16


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for the plan: based on file sizes for a scan, and very large if unknown."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def source_bytes(rows: DataFrame) -> int:
    """Return the total size of the plan's inputs. Unlike `estimated_bytes`, this is not inflated by joins."""
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(sources.apply(index).stats().sizeInBytes()))
        for index in range(sources.size())
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the table is known to be within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimated_bytes(table) <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def with_accurate_size(table: DataFrame) -> DataFrame:
    """Materialize the table if it appears too large to broadcast, so `fits_broadcast` sees its actual size.

    Spark estimates a filtered or aggregated table to be as large as its input.
    """
    return table if fits_broadcast(table) else materialize(table)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
    spread_by: str = "*",
) -> DataFrame:
    """Join `rows` to a lookup `table` with unique join keys. `how` is left, inner, semi or anti.

    The table is broadcast if it fits the threshold. Otherwise a shuffle join is used, with each hot key
    (e.g. a guest account or best seller) salted in proportion to its frequency and its lookup row replicated.

    Detecting hot keys takes one pass over `rows`, or over `keys_from` if the caller has a cheaper
    DataFrame with a similar key distribution. The salt is a hash of the `spread_by` column, which should
    vary across the rows of a hot key. By default the whole row is hashed.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table):
        return rows.join(broadcast(table), join_keys, how)
    (salt_plan,) = _plan_salting(rows if keys_from is None else keys_from, join_keys)
    return salt_plan.join(rows, table, how, spread_by)


def lookup_join_each(rows: DataFrame, **tables: DataFrame) -> DataFrame:
    """Apply a left `lookup_join` to each table, using its keyword as the join key.

    Intended for rows that are expensive to recompute. If any table is too large to broadcast, the rows are
    materialized and a single pass detects the hot keys for all such tables.
    """
    shuffle_keys = [key for key, table in tables.items() if not fits_broadcast(table)]
    salt_plans = {}
    if shuffle_keys:
        rows = materialize(rows)
        salt_plans = dict(
            zip(shuffle_keys, _plan_salting(rows, *([key] for key in shuffle_keys)))
        )
    for key, table in tables.items():
        rows = (
            salt_plans[key].join(rows, table, "left")
            if key in salt_plans
            else lookup_join(rows, table, key)
        )
    return rows


def lookup_join_stored(batch: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Left-join a batch to a stored table that may be much larger. The join key must be unique on both sides.

    A left join cannot broadcast its left side, so Spark would shuffle the whole table even for a few rows.
    To avoid this, the scan is filtered to ranges covering the batch's keys, which skips files and pages outside
    them. If the keys fit the broadcast threshold, a broadcast semi join then keeps only the matching rows.
    """
    if fits_broadcast(stored):
        return batch.join(stored, key, "left")
    batch = materialize(batch)
    batch_keys = batch.select(key)
    pruned = stored.filter(_key_range_predicate(batch_keys, key))
    candidates = (
        pruned.join(broadcast(batch_keys), key, "semi")
        if fits_broadcast(batch_keys)
        else pruned
    )
    return batch.join(candidates, key, "left")


def _key_range_predicate(keys: DataFrame, key: str) -> Column:
    """Build a predicate covering all keys with at most `_MAX_KEY_RANGES` ranges of roughly equal key count."""
    ranges = (
        keys.repartitionByRange(_MAX_KEY_RANGES, key)
        .groupBy(spark_partition_id())
        .agg(F.min(key), F.max(key))
    )
    return reduce(
        or_,
        (col(key).between(low, high) for _, low, high in ranges.collect()),
        lit(False),
    )


@contextmanager
def repeated_lookup(
    rows: DataFrame, at_most: DataFrame, on: str, then_by: str | None = None
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner-joins `rows` to successive lookup tables, none larger than `at_most`.

    The rows are partitioned for the join once and cached, so each call only shuffles or broadcasts its table.
    They should be file-backed, so Spark can rebuild cached partitions after losing an executor.

    Broadcast joins need no partitioning, so in that case the rows are partitioned for grouping by `then_by`.
    """
    salt_plan = None if fits_broadcast(at_most) else _plan_salting(rows, [on])[0]
    if salt_plan:
        # Sorting by join key puts equal lookup values on adjacent rows, which compresses well in a shuffle.
        rows = salt_plan.spread(rows).repartition(on, _SALT).sortWithinPartitions(on)
    elif then_by:
        rows = repartition_by_key(rows, [then_by], rows.count()).sortWithinPartitions(
            then_by
        )
    cached = rows.cache()

    def join_table(table: DataFrame) -> DataFrame:
        if salt_plan:
            return cached.join(
                salt_plan.copy(table).hint("shuffle_hash"), [on, _SALT]
            ).drop(_SALT)
        return cached.join(broadcast(table), on)

    try:
        # Populate the cache first, as the planner can only rely on its partitioning once it is materialized.
        cached.count()
        yield join_table
    finally:
        cached.unpersist()


def has_hot_key(rows: DataFrame, key: Column) -> Column:
    """Return whether a row's `key` is hot in `rows`, scanning the key once. False for null keys, and never null."""
    (salt_plan,) = _plan_salting(rows.select(key.alias("key")).dropna(), ["key"])
    return xxhash64(key).isin(list(salt_plan.salts))


@dataclass(frozen=True)
class _Salting:
    """Salts both sides of a join. `salts` maps each hot key's hash to its salt count. Other keys have one salt."""

    keys: Sequence[str]
    salts: dict[int, int]

    def join(
        self, rows: DataFrame, table: DataFrame, how: str, spread_by: str = "*"
    ) -> DataFrame:
        return (
            self.spread(rows, spread_by)
            .join(self.copy(table), [*self.keys, _SALT], how)
            .drop(_SALT)
        )

    def spread(self, rows: DataFrame, spread_by: str = "*") -> DataFrame:
        """Add a deterministic salt based on row content, so a retried task sends each row to the same partition."""
        return rows.withColumn(
            _SALT, self._if_hot(pmod(expr(f"hash({spread_by})"), self._count()))
        )

    def copy(self, table: DataFrame) -> DataFrame:
        return table.withColumn(
            _SALT, explode(sequence(lit(0), self._if_hot(self._count() - 1)))
        )

    def _if_hot(self, salt: Column) -> Column:
        return when(isin_ids(_key_hash(self.keys), self.salts), salt).otherwise(0)

    def _count(self) -> Column:
        entries = json.dumps(
            [
                {"key": key_hash, "salts": salt_count}
                for key_hash, salt_count in self.salts.items()
            ]
        )
        salt_counts = map_from_entries(
            from_json(lit(entries), "array<struct<key: bigint, salts: int>>")
        )
        return salt_counts[expr(_key_hash(self.keys))]


def _plan_salting(rows: DataFrame, *key_sets: Sequence[str]) -> list[_Salting]:
    """Estimate the most frequent keys in one pass and allocate salts in proportion to their frequency.

    Across all hot keys, this replicates about `_SALTS_PER_TASK` lookup table rows per task.
    """
    sketches = [
        f"approx_top_k({_key_hash(keys)}, {round(1 / HOT_KEY_THRESHOLD)}, {_SKETCHED_KEYS})"
        for keys in key_sets
    ]
    row_count, *top_keys = rows.selectExpr("count(*)", *sketches).first()
    total_salts = _SALTS_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    threshold = row_count * max(HOT_KEY_THRESHOLD, 1 / total_salts)
    return [
        _Salting(
            keys,
            {
                key: math.ceil(total_salts * count / row_count)
                for key, count in counts
                if count > threshold
            },
        )
        for keys, counts in zip(key_sets, top_keys)
    ]


def _key_hash(keys: Sequence[str]) -> str:
    """Return SQL that hashes the join key, so null and composite keys need no special handling."""
    return f"xxhash64({', '.join(keys)})"
