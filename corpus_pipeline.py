"""Build training shards from raw documents: drop toxic, duplicate and contaminated documents, mix sources, and shard.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing the `labels` and `benchmark` tables.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from salesmart.files import TemporaryFolder
from salesmart.llm.decontamination import drop_contaminated
from salesmart.llm.mixing import mix_sources
from salesmart.llm.near_duplicates import drop_near_duplicates
from salesmart.llm.queries import (
    MIX_CONFIG,
    RING_CONFIG,
    SIMHASH_CONFIG,
    table,
    training_labels,
)
from salesmart.llm.sharding import shard_documents, write_shards
from salesmart.llm.toxicity.classifier import drop_toxic, train_toxicity
from salesmart.session import create_scratch_dir, scratch_scope, write_and_read


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the input documents and drop the ones it flags."""
    return drop_toxic(docs, train_toxicity(docs, training_labels(spark, sf_dir)))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, SIMHASH_CONFIG)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times according to its source's weight. Copies keep the original id."""
    return mix_sources(docs, MIX_CONFIG)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a `shard` and a `slot` within that shard."""
    return shard_documents(docs, RING_CONFIG)


STAGES = [
    ("toxicity", toxicity),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each stage's output stays in shared storage until the next one is written."""
    docs = table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_dir(spark, "corpus")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = TemporaryFolder(spark, scratch_dir, name)
        with scratch_scope():
            docs = write_and_read(
                stage(spark, docs, sf_dir), f"{stage_dir.path}/documents"
            )
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args(argv)
    write_shards(
        run(SparkSession.builder.appName("corpus").getOrCreate(), args.tables),
        args.output,
    )


if __name__ == "__main__":
    main()
