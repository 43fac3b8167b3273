"""Weak supervision: train a classifier from noisy labelers that may abstain, without ground-truth labels.

Uses expectation-maximization following Dawid and Skene (1979) and Raykar et al., "Learning From Crowds" (2010). It
operates on counts of distinct combinations of votes and features, so its cost does not grow with corpus size.
"""

from typing import NamedTuple

import numpy as np

AGAINST, ABSTAIN, FOR = range(3)

# Pseudo-counts for one negative and one positive span, assuming a labeler votes at its overall rate and is mostly right.
_VOTE_PRIOR = np.array([[1.8, 1.0, 0.2], [0.2, 1.0, 1.8]])
# Identifying a wrong labeler takes three votes. With fewer, the majority vote gets this weight in a span's soft label.
_PRIOR_STRENGTH = 0.3
_L2_PENALTY = 1.0
_ITERATIONS = 40


class LabelModel(NamedTuple):
    """Label model in which a span's log-odds are the sum of its feature ``weights`` and its votes' ``evidence``."""

    # Confusion matrices, indexed by labeler, true label and vote.
    reliabilities: np.ndarray
    weights: np.ndarray

    @property
    def evidence(self) -> np.ndarray:
        """Log-likelihood ratios by labeler and vote, clipped at zero so a vote never supports the opposite class."""
        log_ratios = np.log(self.reliabilities[:, 1] / self.reliabilities[:, 0])
        return np.clip(log_ratios, [-np.inf, -np.inf, 0], [0, np.inf, np.inf])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_label_model(
    votes: np.ndarray, features: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Fit a label model to rows of ``votes`` (one column per labeler) and numeric ``features``, weighted by ``counts``.

    Each iteration estimates every labeler's confusion matrix, takes one Newton step of logistic regression towards
    the soft labels, and updates those labels from the combined posterior. Labels are initialized by majority vote;
    a span with no positive votes starts as negative.
    """
    one_hot = np.eye(3)[votes]
    n_for = one_hot[:, :, FOR].sum(axis=1)
    n_against = one_hot[:, :, AGAINST].sum(axis=1)
    soft_labels = majority = (n_for > n_against).astype(float)
    majority_weight = _PRIOR_STRENGTH * (n_for + n_against < 3)
    prior = _VOTE_PRIOR * (np.average(one_hot, axis=0, weights=counts)[:, None] + 1e-9)
    weights = np.zeros(features.shape[1])
    for _ in range(_ITERATIONS):
        vote_counts = (
            np.einsum(
                "rt,rlv->ltv",
                counts[:, None] * np.column_stack([1 - soft_labels, soft_labels]),
                one_hot,
            )
            + prior
        )
        predicted = _sigmoid(features @ weights)
        gradient = (
            features.T @ (counts * (soft_labels - predicted)) - _L2_PENALTY * weights
        )
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights = weights + step / max(1.0, np.abs(features @ step).max() / 2)
        model = LabelModel(
            vote_counts / vote_counts.sum(axis=2, keepdims=True), weights
        )
        posterior = _sigmoid(
            features @ weights + np.einsum("rlv,lv->r", one_hot, model.evidence)
        )
        soft_labels = majority_weight * majority + (1 - majority_weight) * posterior
    return model
