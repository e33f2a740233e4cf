"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Each shard owns many virtual nodes on the ring. A key is assigned to the next node clockwise whose shard has spare
capacity (Mirrokni, Thorup and Zadimoghaddam, 2018). No shard exceeds its capacity, and adding a shard moves few rows
other than those assigned to it.

Keys are assigned in ring order. Overflow then depends only on each arc's load, and a row's shard only on the
cumulative load before it, which Spark computes over evenly sized partitions.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Literal

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    get,
    isnull,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from salesmart.llm.expressions import sanitized_text
from salesmart.llm.rows import bucket_index, fetch_rows, long_array, row_key
from salesmart.operators.joins import lookup_join
from salesmart.operators.ranking import with_running_totals
from salesmart.session import materialize


@dataclass(frozen=True)
class HashRingConfig:
    """Hash ring settings. Each shard holds at most `1 + slack` times the average number of rows or bytes.

    Higher slack moves fewer rows. With zero slack, row counts differ by at most one, or byte sizes are equal except
    for documents that straddle a capacity limit.
    """

    shards: int
    balance: Literal["rows", "bytes"] = "rows"
    slack: float = 0.0
    virtual_nodes: int = 256

    def __post_init__(self):
        if (
            self.shards < 1
            or self.virtual_nodes < 1
            or self.slack < 0
            or self.balance not in ("rows", "bytes")
        ):
            raise ValueError(f"Not a usable ring: {self}")

    @cached_property
    def nodes(self) -> list[tuple[int, int]]:
        """The (position, shard) of each virtual node, clockwise. Positions are independent of the other shards."""
        return sorted(
            (xxhash.xxh64_intdigest(f"{shard}/{node}".encode()) - 2**63, shard)
            for shard in range(self.shards)
            for node in range(self.virtual_nodes)
        )

    def capacities(self, total_load: int) -> list[int]:
        base_load, remainder = divmod(total_load, self.shards)
        return [
            base_load + (shard < remainder) + math.ceil(base_load * self.slack)
            for shard in range(self.shards)
        ]

    def fill(self, arc_loads: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int]]:
        """Allocate each (arc, load) in order, yielding (start offset, shard) for each range of cumulative load."""
        arc_loads = list(arc_loads)
        remaining_capacity = self.capacities(sum(load for _, load in arc_loads))
        offset = 0
        for node, load in arc_loads:
            while load:
                shard = self.nodes[node % len(self.nodes)][1]
                allocated = min(load, remaining_capacity[shard])
                if allocated:
                    yield offset, shard
                remaining_capacity[shard] -= allocated
                offset, load, node = offset + allocated, load - allocated, node + 1


def stored_size() -> Column:
    """Return a document's size in a shard: its UTF-8 byte length plus one separator byte."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def assign_shards(
    docs: DataFrame, ring: HashRingConfig, *extra_columns: Column
) -> DataFrame:
    """Return each row's `doc_id`, the `extra_columns`, its `shard` and its zero-based `slot` within that shard.

    The text is the shard key, so identical texts share a shard. Duplicated texts are assigned first, so a duplicate
    group is split only when such groups alone exceed a shard's capacity. Slot order is pseudorandom but deterministic.

    Null text is treated as empty. Rows with a null id and duplicate rows each get their own slot, and empty input
    returns no rows. No text is shuffled, regardless of length, and other columns are ignored.
    """
    rows = materialize(
        docs.select(
            struct("doc_id", *extra_columns).alias("row"),
            xxhash64(sanitized_text()).alias("point"),
            xxhash64("doc_id", "text").alias("draw"),
            (stored_size() if ring.balance == "bytes" else lit(1)).alias("load"),
        )
    )
    duplicates = materialize(rows.groupBy("point").count().filter("count > 1"))
    flagged = (
        lookup_join(rows, duplicates, "point", spread_by="draw")
        .withColumn("single", isnull("count"))
        .drop("count")
    )
    cumulative = materialize(
        with_running_totals(
            flagged, ["single", "point", "draw", "row"], {"entered": col("load")}
        )
    )

    arc = bucket_index([position for position, _ in ring.nodes], col("point"))
    arc_loads = sorted(
        cumulative.groupBy("single", arc.alias("arc")).agg(F.sum("load")).collect()
    )
    shard_by_offset = dict(ring.fill((arc, load) for _, arc, load in arc_loads))
    range_index = bucket_index(list(shard_by_offset), col("entered") - col("load"))
    shard = get(long_array(list(shard_by_offset.values())), range_index - 1).cast("int")

    assignments = cumulative.select("row", "draw", shard.alias("shard"))
    numbered = with_running_totals(
        assignments, ["draw", "row"], {"filled": lit(1)}, per=["shard"]
    )
    return numbered.select("row.*", "shard", (col("filled") - 1).alias("slot"))


def shard_documents(docs: DataFrame, ring: HashRingConfig) -> DataFrame:
    """Add `shard` and `slot` from `assign_shards` to every row of `docs`, replacing columns with those names."""
    return fetch_rows(docs, assign_shards(docs, ring, row_key(docs)).drop("doc_id"))


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write `shard_documents` output as a new Parquet table partitioned by shard, with each file sorted by slot."""
    repartitioned = sharded.repartition("shard", floor(col("slot") / rows_per_file))
    writer = repartitioned.sortWithinPartitions("shard", "slot").write.option(
        "maxRecordsPerFile", rows_per_file
    )
    writer.partitionBy("shard").parquet(path)
