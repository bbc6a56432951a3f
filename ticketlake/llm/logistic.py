"""Lightweight logistic regression on samples of bounded size."""

from __future__ import annotations

import numpy as np

_MAX_NEWTON_STEPS = 100
_MAX_STEP_SIZE = 1.0
_PLATT_RIDGE = 1e-3
_GRADIENT_STEPS = 300
_MIN_FEATURE_COUNT = 3


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray | float:
    """Convert log odds to a probability."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_platt(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling, returning the non-negative slope and the intercept that map scores to log odds of label 1.

    Uses Platt's label smoothing so that the fit stays finite on perfectly separable data.
    """
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    inputs = np.column_stack([scores, np.ones(len(scores))])
    prior = np.array([0.0, np.log((positives + 1) / (negatives + 1))])
    coefs = prior
    for _ in range(_MAX_NEWTON_STEPS):
        predicted = sigmoid(inputs @ coefs)
        hessian = (
            inputs.T * predicted * (1 - predicted)
        ) @ inputs + _PLATT_RIDGE * np.eye(2)
        step = np.linalg.solve(
            hessian, inputs.T @ (predicted - targets) + _PLATT_RIDGE * (coefs - prior)
        )
        coefs = coefs - step / max(np.abs(step).max() / _MAX_STEP_SIZE, 1)
    slope, intercept = coefs if coefs[0] > 0 else prior
    return float(slope), float(intercept)


def fit_hashed(
    features: np.ndarray, offsets: np.ndarray, targets: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Fit L2-regularized logistic regression weights for hashed features, given per-row offsets and soft targets.

    Rarely used buckets keep a weight of zero, since they would only overfit noisy targets.
    """
    weights = np.zeros(num_buckets)
    features_per_row = features.shape[1]
    counts = np.bincount(features.ravel(), minlength=num_buckets)
    # The divisor is an upper bound on the curvature, so every step decreases the loss.
    learning_rates = (counts >= _MIN_FEATURE_COUNT) / (
        counts * features_per_row / 4 + 1
    )
    for _ in range(_GRADIENT_STEPS):
        errors = sigmoid(offsets + weights[features].sum(axis=1)) - targets
        weights -= learning_rates * (
            np.bincount(
                features.ravel(), np.repeat(errors, features_per_row), num_buckets
            )
            + weights
        )
    return weights
