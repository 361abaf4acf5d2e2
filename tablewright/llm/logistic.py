"""Logistic regression on a bounded sample of examples."""

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit_logistic(
    features: np.ndarray, positives: np.ndarray, negatives: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit weights that minimise the logistic loss with an L2 `penalty`, using damped Newton steps.

    `positives` and `negatives` count how often each row of `features` was observed with label 1 and label 0.
    """

    def compute_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            positives @ np.logaddexp(0, -logits)
            + negatives @ np.logaddexp(0, logits)
            + penalty / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    while True:
        probs = sigmoid(features @ weights)
        gradient = (
            features.T @ ((positives + negatives) * probs - positives)
            + penalty * weights
        )
        hessian = (
            features.T * ((positives + negatives) * probs * (1 - probs))
        ) @ features
        step = np.linalg.solve(hessian + penalty * np.eye(len(weights)), gradient)
        previous_loss = compute_loss(weights)
        while compute_loss(weights - step) > previous_loss:
            step /= 2
        weights = weights - step
        if previous_loss - compute_loss(weights) <= 1e-10 * (1 + previous_loss):
            return weights
