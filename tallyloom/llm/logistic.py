"""Logistic regression for estimating probabilities from a small number of features."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_TOLERANCE = 1e-6


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def predict_proba(features: np.ndarray, weights: Sequence[float]) -> np.ndarray:
    """Predict a probability for each row of ``features``. The first weight is the intercept."""
    return sigmoid(weights[0] + features @ np.asarray(weights[1:]))


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    prior: Sequence[float],
    reg_param: float,
    counts: np.ndarray | int = 1,
) -> tuple[float, ...]:
    """Fit weights with an L2 penalty of ``reg_param`` times their squared distance from ``prior``.

    Uses Newton's method, halving each step until it lowers the loss. Returns ``prior`` if there
    are no rows. ``counts`` gives the frequency weight of each row.
    """
    design_matrix = np.column_stack([np.ones(len(labels)), features])

    def loss(weights: np.ndarray) -> float:
        logits = design_matrix @ weights
        penalty = reg_param * np.sum((weights - prior) ** 2)
        return np.sum(counts * (np.logaddexp(0, logits) - labels * logits)) + penalty

    weights = np.array(prior, float)
    while True:
        probs = sigmoid(design_matrix @ weights)
        gradient = design_matrix.T @ (counts * (probs - labels)) + 2 * reg_param * (
            weights - prior
        )
        weighted_design = design_matrix.T * probs * (counts * (1 - probs))
        hessian = weighted_design @ design_matrix + 2 * reg_param * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while np.abs(step).max() > _TOLERANCE and loss(weights - step) >= loss(weights):
            step /= 2
        if not np.abs(step).max() > _TOLERANCE:
            return tuple(weights.tolist())
        weights -= step
