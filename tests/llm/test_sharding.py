from bisect import bisect_right
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import col

from salesmart.llm.sharding import (
    HashRingConfig,
    assign_shards,
    shard_documents,
    stored_size,
    write_shards,
)
from tests.helpers import LARGE_DATA_CONF, settings, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

ROWS = [
    (doc_id, generate_text(doc_id % 1900, 5 + doc_id % 1900 % 40))
    for doc_id in range(2003)
]


def assign_shards_sequentially(rows, ring):
    """Assign shards with a sequential reference implementation of consistent hashing with bounded loads."""
    text_counts = Counter(text for _, text in rows)
    node_hashes = [node_hash for node_hash, _ in ring.nodes]
    remaining_capacity = ring.capacities(len(rows))
    assignments = {}

    def hash_text(text):
        return int.from_bytes(xxhash.xxh64_digest(text.encode(), 42), signed=True)

    for doc_id, text in sorted(
        rows, key=lambda row: (text_counts[row[1]] == 1, hash_text(row[1]))
    ):
        node_index = bisect_right(node_hashes, hash_text(text))
        while not remaining_capacity[
            shard := ring.nodes[node_index % len(node_hashes)][1]
        ]:
            node_index += 1
        remaining_capacity[shard] -= 1
        assignments[doc_id] = shard
    return assignments


def assert_balanced_and_contiguous(rows, num_shards):
    counts = Counter(row.shard for row in rows)
    assert (
        set(counts) == set(range(num_shards))
        and max(counts.values()) - min(counts.values()) <= 1
    )
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard in counts for slot in range(counts[shard])
    }


def test_assignment_matches_sequential_reference_and_colocates_duplicates(spark):
    with settings(spark, LARGE_DATA_CONF):
        sharded_rows = assign_shards(
            documents(spark, ROWS), HashRingConfig(8), col("text")
        ).collect()

    assert {
        row.doc_id: row.shard for row in sharded_rows
    } == assign_shards_sequentially(ROWS, HashRingConfig(8))
    assert len({(row.text, row.shard) for row in sharded_rows}) == len(
        {text for _, text in ROWS}
    )
    assert_balanced_and_contiguous(sharded_rows, 8)


def test_adding_a_shard_reassigns_few_rows():
    before = assign_shards_sequentially(ROWS, HashRingConfig(8))
    after = assign_shards_sequentially(ROWS, HashRingConfig(9))
    assert sum(before[doc_id] != after[doc_id] for doc_id in before) < 0.2 * len(ROWS)


def test_shard_sizes_are_balanced_despite_hot_key(spark):
    rows = [*ROWS, *((doc_id, generate_text(0, 20)) for doc_id in range(5000, 6000))]
    sharded_rows = assign_shards(
        documents(spark, rows), HashRingConfig(8, "bytes"), stored_size().alias("size")
    ).collect()

    sizes = [
        sum(row.size for row in sharded_rows if row.shard == shard)
        for shard in range(8)
    ]
    assert len(sharded_rows) == len(rows) and max(sizes) - min(sizes) < 2 * max(
        row.size for row in sharded_rows
    )


def test_writes_all_edge_case_rows_with_unique_slots(spark, tmp_path):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))

    write_shards(shard_documents(docs_df, HashRingConfig(3)), str(tmp_path / "shards"))

    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_balanced_and_contiguous(written_df.collect(), 3)
    assert values(written_df.drop("shard", "slot")) == values(
        docs_df.drop("shard", "slot")
    )


def test_heavily_duplicated_row_is_spread_across_balanced_shards(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [*ROWS, *[(None, "the same again")] * 1500])
    )

    sharded_rows = shard_documents(docs_df, HashRingConfig(8)).collect()

    assert_balanced_and_contiguous(sharded_rows, 8)
    assert Counter(row[:2] for row in sharded_rows) == Counter(
        values(docs_df, "doc_id", "text")
    )


def test_handles_empty_input(spark):
    assert shard_documents(documents(spark, []), HashRingConfig(8)).isEmpty()


def test_hash_ring_rejects_zero_shards():
    with pytest.raises(ValueError):
        HashRingConfig(0)
