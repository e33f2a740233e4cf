"""A generative model of votes, fitted by expectation-maximisation (based on Ratner et al., 2016).

The true label is latent. Given the label, each voter depends on at most one other, along the tree that captures the
most mutual information (Chow and Liu, 1968). This prevents redundant voters from being counted as independent
evidence. Known labels are used where available but are not required.
"""

from dataclasses import dataclass

import numpy as np

# Pseudocount added to every count table, distributed according to the corpus-wide vote rates.
_SMOOTHING = 1.0
# Sample weight of a labelled document. A tree cannot capture every correlation, and unlabelled documents would
# otherwise bias the latent label toward explaining the remaining ones, such as the language of a text.
_LABEL_WEIGHT = 10
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LabelModel:
    """A label model with tree-structured dependencies between voters. The root is its own parent.

    `firing[label, voter, parent_vote]` is the probability that a voter votes "toxic". `accuracies` is each voter's
    precision, and `dependence` is the pairwise mutual information between voters given the label, in nats.
    """

    prior: float
    parents: np.ndarray
    firing: np.ndarray
    accuracies: np.ndarray
    dependence: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        max_iterations: int = 100,
    ) -> "LabelModel":
        """Fit on distinct rows of 0/1 `votes`, each with a document count and a label (NaN if unknown)."""
        is_unlabelled = np.isnan(labels)
        counts = np.where(is_unlabelled, counts, _LABEL_WEIGHT * counts)
        toxic_probs = np.where(is_unlabelled, 1 - 0.3 ** votes.sum(axis=1), labels)
        for _ in range(max_iterations):
            model = cls._maximise(
                votes, np.stack([counts * (1 - toxic_probs), counts * toxic_probs])
            )
            previous_probs = toxic_probs
            toxic_probs = np.where(is_unlabelled, model.posterior(votes), labels)
            if np.abs(toxic_probs - previous_probs).max(initial=0) < _TOLERANCE:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of toxicity for each row of votes."""
        log_odds = np.full(len(votes), np.log(self.prior / (1 - self.prior)))
        for voter, parent in enumerate(self.parents):
            firing = self.firing[:, voter, votes[:, parent]]
            clean_log_likelihood, toxic_log_likelihood = np.log(
                np.where(votes[:, voter], firing, 1 - firing)
            )
            log_odds += toxic_log_likelihood - clean_log_likelihood
        return np.exp(-np.logaddexp(0, -log_odds))

    @classmethod
    def _maximise(cls, votes: np.ndarray, weights: np.ndarray) -> "LabelModel":
        """Run the M-step: estimate the model from the expected clean and toxic counts for each row of votes."""
        voters = np.arange(votes.shape[1])
        class_totals = weights.sum(axis=1)
        joint_counts = np.stack(
            [_pair_counts(votes, row_weights) for row_weights in weights]
        )
        positive_counts = joint_counts[:, voters, voters, 1, 1]
        marginal_rates = (positive_counts.sum(axis=0) + 0.5) / (class_totals.sum() + 1)
        rates = (positive_counts + _SMOOTHING * marginal_rates) / (
            class_totals[:, None] + _SMOOTHING
        )

        dependence = _mutual_information(joint_counts) / max(class_totals.sum(), 1)
        parents = _maximum_spanning_tree(dependence)
        edge_counts = joint_counts[:, voters, parents]
        firing = (edge_counts[:, :, 1] + _SMOOTHING * rates[..., None]) / (
            edge_counts.sum(axis=2) + _SMOOTHING
        )
        firing[:, :1] = rates[:, :1, None]

        prior = (class_totals[1] + 0.5) / (class_totals.sum() + 1)
        accuracies = prior * rates[1] / (prior * rates[1] + (1 - prior) * rates[0])
        return cls(prior, parents, firing, accuracies, dependence)


def _pair_counts(votes: np.ndarray, row_weights: np.ndarray) -> np.ndarray:
    """Return weighted contingency tables for all voter pairs, indexed by `[voter_i, voter_j, vote_i, vote_j]`."""
    count_ij = (votes.T * row_weights) @ votes
    count_i = np.diag(count_ij)[:, None]
    count_j = np.diag(count_ij)[None, :]
    table = np.array(
        [
            [row_weights.sum() - count_i - count_j + count_ij, count_j - count_ij],
            [count_i - count_ij, count_ij],
        ]
    )
    return table.transpose(2, 3, 0, 1).clip(min=0)


def _mutual_information(joint_counts: np.ndarray) -> np.ndarray:
    joint_counts = joint_counts + _TOLERANCE
    marginal_products = joint_counts.sum(axis=3, keepdims=True) * joint_counts.sum(
        axis=4, keepdims=True
    )
    expected_counts = marginal_products / joint_counts.sum(axis=(3, 4), keepdims=True)
    return (joint_counts * np.log(joint_counts / expected_counts)).sum(axis=(0, 3, 4))


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree rooted at node 0, using Prim's algorithm."""
    parents = np.zeros(len(weights), int)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        crossing_weights = np.where(in_tree[:, None] & ~in_tree, weights, -np.inf)
        parent, child = np.unravel_index(
            crossing_weights.argmax(), crossing_weights.shape
        )
        parents[child], in_tree[child] = parent, True
    return parents
