from collections import Counter

import pytest

import corpus_pipeline
from salesmart.llm import queries
from salesmart.session import materialize
from tests.helpers import read_snapshot_rows, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def test_pipeline_writes_clean_deduplicated_documents_to_balanced_shards(
    spark, tmp_path, typical
):
    corpus_pipeline.main([typical, str(tmp_path / "shards")])

    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    source_docs = {
        row["doc_id"]: row for row in read_snapshot_rows(typical, "documents")
    }
    copy_counts = Counter(row.doc_id for row in rows)
    texts = [source_docs[doc_id]["text"] for doc_id in copy_counts]
    toxic_ids = {
        row["doc_id"] for row in read_snapshot_rows(typical, "labels") if row["toxic"]
    }
    assert all(row.asDict().items() >= source_docs[row.doc_id].items() for row in rows)
    assert (
        len(set(texts)) == len(texts) > 0.4 * len(source_docs)
        and 1 < max(copy_counts.values()) <= 3
    )
    assert len(toxic_ids & set(copy_counts)) < 0.2 * len(toxic_ids)
    assert not any(
        item["text"] in text
        for item in read_snapshot_rows(typical, "benchmark")
        for text in texts
    )
    assert set(Counter(row.shard for row in rows).values()) <= {
        len(rows) // 8,
        len(rows) // 8 + 1,
    }


def test_every_stage_handles_edge_cases_and_preserves_columns(spark, typical):
    benchmark_text = read_snapshot_rows(typical, "benchmark")[0]["text"]
    # The insult is synthetic test data.
    injected_rows = [
        (8001, "you stupid idiot, you scum"),
        (8002, f"{generate_text(1, 50)} {benchmark_text}"),
        (9999, "ONE"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, *injected_rows])
    )
    ids_by_stage = {}
    input_columns = docs_df.columns

    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, typical))
        ids_by_stage[name] = Counter(values(docs_df, "doc_id"))
        assert sorted(docs_df.columns) == sorted(input_columns)

    assert Counter(row[0] for row in [*EDGE_CASE_ROWS, *injected_rows]) - ids_by_stage[
        "toxicity"
    ] == {8001: 1}
    assert ids_by_stage["toxicity"] - ids_by_stage["near_dedup"] == Counter(
        [9002, 9003, 9008, 9999, None]
    )
    assert ids_by_stage["near_dedup"] - ids_by_stage["decontamination"] == {8002: 1}
    assert (
        ids_by_stage["sharding"] == ids_by_stage["mixing"]
        and ids_by_stage["mixing"][9004] == 3
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_every_stage_handles_empty_input(spark, typical, stage):
    assert stage(spark, materialize(documents(spark, [])), typical).collect() == []


def test_toxicity_precision_and_recall_on_held_out_labels(spark, data_root):
    snapshot_dir = str(data_root / "sf0.1")
    predictions_df = queries.toxicity_scores(spark, snapshot_dir).join(
        queries.table(spark, snapshot_dir, "labels"), "doc_id"
    )

    confusion_matrix = Counter(
        values(predictions_df.filter("held_out"), "toxic", "predicted")
    )

    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] > 9 * confusion_matrix[0, 1]
    )
