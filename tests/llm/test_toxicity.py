import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from salesmart.llm.toxicity.classifier import drop_toxic, score_toxicity, train_toxicity
from salesmart.llm.toxicity.label_model import LabelModel
from salesmart.llm.toxicity.voters import Voters
from tests.helpers import values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
    make_df_from_ddl,
    with_conflicting_columns,
)

# The toxic text here is synthetic test data. In the synthetic language, every word starting with "zork" is an insult.
INSULTS = ["idiot", "STUPID", "trash!", "moron", "pathetic", "scum"]


def labels(spark, rows):
    return make_df_from_ddl(spark, "doc_id long, toxic int", rows)


def generate_document_text(doc_id):
    """Generate text that is toxic in English for 10% of ids and in the synthetic language for another 10%."""
    rng = random.Random(doc_id)
    insults_by_bucket = {
        0: rng.sample(INSULTS, 3),
        1: [f"zork{suffix}" for suffix in rng.sample(SYLLABLES, 3)],
    }
    return " ".join(
        [
            generate_text(doc_id, 40),
            *insults_by_bucket.get(doc_id % 10, [])[: rng.randint(1, 3)],
            generate_text(-doc_id, 20),
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    near_duplicates = [
        (n, f"{generate_document_text(0)} {n}") for n in range(1000, 1100)
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [
                *((n, generate_document_text(n)) for n in range(600)),
                *near_duplicates,
                *EDGE_CASE_ROWS,
            ],
        )
    )
    gold_labels = [
        *((n, int(n % 10 < 2)) for n in range(200)),
        *((n, 1) for n, _ in near_duplicates),
    ]
    edge_case_labels = [
        (None, 1),
        (9001, 0),
        (9004, None),
        (9005, 0),
        (9005, 1),
        (9008, 0),
        (9008, 0),
        (77777, 1),
    ]
    return train_toxicity(docs_df, labels(spark, gold_labels + edge_case_labels))


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    is_toxic = rng.random(100_000) < 0.2
    vote_rates = np.array([[0.01, 0.05, 0.02, 0.03, 0.2], [0.7, 0.6, 0.5, 0.8, 0.3]])
    votes = rng.random((len(is_toxic), 5)) < vote_rates[is_toxic.astype(int)]
    votes = np.column_stack(
        [votes, votes[:, 4] ^ (rng.random(len(is_toxic)) < 0.02)]
    ).astype(np.int8)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    label_model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan))

    assert label_model.prior == pytest.approx(0.2, abs=0.02)
    assert label_model.accuracies == pytest.approx(
        [is_toxic[column == 1].mean() for column in votes.T], abs=0.05
    )
    assert label_model.parents[5] == 4 or label_model.parents[4] == 5
    correlated_posterior, independent_posterior = label_model.posterior(
        np.array([[0, 0, 0, 0, 1, 1], [1, 0, 1, 0, 0, 0]])
    )
    assert correlated_posterior < 0.1 and independent_posterior > 0.8


def test_lexicon_and_regex_labeling_functions_flag_expected_texts(spark):
    cases = {
        "You are such an IDIOT.": {"name calling", "personal attack"},
        "Oh, shut up, f**k": {"dismissal", "masked profanity"},
        "GO AWAY RIGHT NOW!": {"shouting"},
        "The trashcan is an oxymoron.": set(),
    }
    voters = Voters()
    votes_df = documents(spark, enumerate(cases)).select(
        "text", voters.votes(voters.signals(col("text")))
    )
    for text, vote_mask in votes_df.collect():
        assert {
            name for bit, name in enumerate(voters.names) if vote_mask >> bit & 1
        } == cases[text]


def test_classifies_unseen_documents_in_both_languages(spark, model):
    scored_rows = score_toxicity(
        documents(spark, [(n, generate_document_text(n)) for n in range(2000, 2500)]),
        model,
    ).collect()

    assert sum(row.predicted != (row.doc_id % 10 < 2) for row in scored_rows) <= 5
    assert "zork*" in model.voters.cues


def test_keeps_edge_case_rows_unless_toxic(spark, model):
    clean_rows = [row for row in EDGE_CASE_ROWS if row[0] != 9006]
    toxic_rows = [
        (None, generate_document_text(10)),
        (9008, f"{'calm ' * 100_000} idiot"),
    ]

    filtered_df = drop_toxic(
        with_conflicting_columns(documents(spark, [*clean_rows, *toxic_rows])), model
    )

    assert values(filtered_df) == values(
        with_conflicting_columns(documents(spark, clean_rows))
    )


def test_trains_classifier_from_weak_labels_only(spark):
    docs_df = documents(spark, [(n, generate_document_text(n)) for n in range(600)])
    scored_df = score_toxicity(docs_df, train_toxicity(docs_df, labels(spark, [])))
    assert values(scored_df.filter("predicted = 1"), "doc_id") == list(
        range(0, 600, 10)
    )


def test_model_trained_on_empty_input_flags_no_documents(spark):
    model = train_toxicity(documents(spark, []), labels(spark, []))
    assert values(
        score_toxicity(documents(spark, EDGE_CASE_ROWS), model), "predicted"
    ) == [0] * len(EDGE_CASE_ROWS)
    assert drop_toxic(documents(spark, []), model).isEmpty()
