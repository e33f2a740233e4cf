"""Train and apply a weakly supervised toxicity classifier.

1. Mine lexicons from any labelled documents to cover what the configured voters miss, such as other languages.
2. Apply all voters to every document and fit the label model on the vote pattern counts.
3. Fit a logistic regression to the label model's posteriors for all documents, with cues and patterns as features.

Scores depend only on the text.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    concat,
    exp,
    explode,
    expr,
    lit,
    map_from_entries,
    sequence,
    transform,
    xxhash64,
)

from salesmart.llm.expressions import sanitized_text
from salesmart.llm.toxicity.cues import mine_cues
from salesmart.llm.toxicity.label_model import LabelModel
from salesmart.llm.toxicity.voters import Voters
from salesmart.operators.joins import lookup_join
from salesmart.session import materialize

THRESHOLD = 0.3
# Floating-point sums across partitions vary slightly between runs. Round the weights to keep them reproducible.
_WEIGHT_PLACES = 3


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Up to `max_cues` cues are mined from a sample of up to `max_examples` labelled documents.

    `weight_scale` is the standard deviation of the prior on the classifier's weights.
    """

    voters: Voters = Voters()
    max_examples: int = 20_000
    max_cues: int = 200
    weight_scale: float = 5.0


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over the presence and density of each voter signal, with the label model used to train it."""

    voters: Voters
    label_model: LabelModel
    intercept: float
    presence_weights: list[float]
    density_weights: list[float]

    def score(self, text: Column) -> Column:
        """Return the toxicity probability of `text`, which must not be null."""
        presence = lit(self.presence_weights)
        density = lit(self.density_weights)

        def add_contribution(logit: Column, match: Column) -> Column:
            return (
                logit
                + presence[match["signal"]]
                + density[match["signal"]] * match["density"]
            )

        return 1 / (
            1
            + exp(
                -aggregate(
                    self.voters.signals(text), lit(self.intercept), add_contribution
                )
            )
        )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on all of `docs`, using `labels` (`doc_id`, `toxic` as 0 or 1) where available.

    Labels that are null, conflicting or match no document are ignored, and `labels` may be empty. If the documents
    contain no toxicity signals, every text gets the same low score.
    """
    mean_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(expr("avg(int(toxic)) AS label"))
    )
    valid_labels = materialize(
        mean_labels.filter("label IN (0, 1)").join(
            docs.select("doc_id").distinct(), "doc_id", "semi"
        )
    )
    mined_cues = mine_cues(
        _sample_examples(docs, valid_labels, config.max_examples), config.max_cues
    )
    voters = config.voters.with_mined(mined_cues)

    signals = materialize(
        docs.select("doc_id", voters.signals(sanitized_text()).alias("signals"))
    )
    signal_counts = (
        lookup_join(signals, valid_labels, "doc_id").groupBy("signals", "label").count()
    )
    signal_counts = materialize(
        signal_counts.withColumn("votes", voters.votes(col("signals")))
    )
    label_model, posteriors = _fit_label_model(signal_counts, len(voters.names))
    train_data = lookup_join(signal_counts, posteriors, "votes").select(
        "signals", "count", coalesce("label", "toxic").alias("toxic")
    )
    return ToxicityModel(
        voters,
        label_model,
        *_fit_classifier(train_data, len(voters.signal_names), config),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's `doc_id`, `score` (0 to 1) and `predicted` (1 if the score is at least `threshold`, else 0).

    Null and empty texts score the same as any text without cues, and long texts are not truncated. Null ids and
    duplicate rows are preserved, empty input returns no rows, and other columns are ignored. No shuffle is required.
    """
    scored = docs.select("doc_id", model.score(sanitized_text()).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter out the rows that `score_toxicity` predicts to be toxic, preserving all columns."""
    return docs.filter(model.score(sanitized_text()) < threshold)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` labelled documents by id hash, deduplicated on text and label."""
    sampled_labels = labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    labelled = docs.select("doc_id", sanitized_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    return labelled.selectExpr(
        "xxhash64(text, label) AS example", "text", "label = 1 AS toxic"
    ).distinct()


def _fit_label_model(
    signal_counts: DataFrame, num_voters: int
) -> tuple[LabelModel, DataFrame]:
    """Fit the label model and return it with the posterior `toxic` probability of each `votes` pattern."""
    patterns = signal_counts.groupBy("votes", "label").sum("count").toArrow()
    patterns = patterns.sort_by([("votes", "ascending"), ("label", "ascending")])
    masks, labels, counts = (column.to_numpy() for column in patterns.columns)
    votes = (masks[:, None] >> np.arange(num_voters) & 1).astype(np.int8)
    model = LabelModel.fit(votes, counts, labels)
    unique_masks, first_indices = np.unique(masks, return_index=True)
    posteriors = pa.table(
        {"votes": unique_masks, "toxic": model.posterior(votes[first_indices])}
    )
    return model, signal_counts.sparkSession.createDataFrame(posteriors)


def _fit_classifier(
    train_data: DataFrame, num_signals: int, config: TrainingConfig
) -> tuple[float, list[float], list[float]]:
    """Fit a logistic regression and return its intercept, presence weights and density weights.

    Each row becomes one example per class, weighted by its class probability. Weights are also scaled by the label
    model's confidence, so known labels dominate where the votes are ambiguous.

    Density is mean-centred. A weight regularized to zero then means that density has no effect, so a cue with no
    false positives keeps its full weight in a long text.
    """
    occurrences = train_data.select(
        "count", explode("signals.density").alias("density")
    )
    mean_density = round(
        occurrences.selectExpr("sum(count * density) / sum(count)").first()[0] or 0.0,
        _WEIGHT_PLACES,
    )
    density_by_signal = map_from_entries("signals")
    densities = transform(
        sequence(lit(0), lit(num_signals - 1)), lambda signal: density_by_signal[signal]
    )
    features = concat(
        transform(densities, lambda density: density.isNotNull().cast("double")),
        transform(
            densities, lambda density: coalesce(density - mean_density, lit(0.0))
        ),
    )
    weighted = train_data.select(
        features.alias("features"),
        "toxic",
        expr("count * pow(2 * toxic - 1, 2) AS sureness"),
    )
    stack_expr = (
        "stack(2, 1D, sureness * toxic, 0D, sureness * (1 - toxic)) AS (label, weight)"
    )
    examples = materialize(
        weighted.selectExpr("features", stack_expr).filter("weight > 0")
    )

    agg_exprs = "sum(weight)", "sum(weight * label)", "bool_or(array_max(features) > 0)"
    total_weight, toxic_weight, has_signal = (
        value or 0 for value in examples.selectExpr(*agg_exprs).first()
    )
    if not has_signal or not 0 < toxic_weight < total_weight:
        return (
            math.log((toxic_weight + 0.1) / (total_weight - toxic_weight + 0.9)),
            [0.0] * num_signals,
            [0.0] * num_signals,
        )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=1 / (total_weight * config.weight_scale**2),
        standardization=False,
        tol=1e-5,
    )
    model = regression.fit(examples.withColumn("features", array_to_vector("features")))
    intercept, *weights = (
        round(float(weight), _WEIGHT_PLACES)
        for weight in (model.intercept, *model.coefficients)
    )
    weights_at_mean = weights[:num_signals]
    slopes = weights[num_signals:]
    return (
        intercept,
        [
            weight - slope * mean_density
            for weight, slope in zip(weights_at_mean, slopes)
        ],
        slopes,
    )
