"""Gradient-boosted trees for binary classification that compile to a SQL expression."""

from typing import NamedTuple

import numpy as np

from tablewright.llm.logistic import sigmoid

_L2_PENALTY = 1.0
_MIN_GAIN = 0.5


class Split(NamedTuple):
    """A tree node that routes rows whose feature is at most `limit` to `low`. Each child is a split or a leaf value."""

    feature: int
    limit: int
    low: "Split | float"
    high: "Split | float"


def predict(tree: Split | float, features: np.ndarray) -> np.ndarray:
    """Return the leaf value for each row."""
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    return np.where(
        features[:, tree.feature] <= tree.limit,
        predict(tree.low, features),
        predict(tree.high, features),
    )


def to_sql(tree: Split | float, features: str) -> str:
    """Compile the tree to a SQL expression that returns the leaf value for the array `features`."""
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    low_sql = to_sql(tree.low, features)
    high_sql = to_sql(tree.high, features)
    return f"if({features}[{tree.feature}] <= {tree.limit}, {low_sql}, {high_sql})"


def _grow_tree(
    features: np.ndarray,
    grad: np.ndarray,
    hess: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Split | float:
    total_grad, total_hess = grad.sum(), hess.sum()
    best_split = None
    best_gain = total_grad**2 / (total_hess + _L2_PENALTY) + _MIN_GAIN
    for feature, values in enumerate(features.T if depth else []):
        low_grad, low_hess = (
            np.bincount(values, weights, 1).cumsum() for weights in (grad, hess)
        )
        gains = low_grad**2 / (low_hess + _L2_PENALTY)
        gains += (total_grad - low_grad) ** 2 / (total_hess - low_hess + _L2_PENALTY)
        if gains.max() > best_gain:
            best_split = (feature, int(gains.argmax()))
            best_gain = gains.max()
    if best_split is None:
        return float(-learning_rate * total_grad / (total_hess + _L2_PENALTY))
    is_low = features[:, best_split[0]] <= best_split[1]
    return Split(
        *best_split,
        *(
            _grow_tree(features[mask], grad[mask], hess[mask], depth - 1, learning_rate)
            for mask in (is_low, ~is_low)
        ),
    )


def fit_trees(
    features: np.ndarray,
    positives: np.ndarray,
    negatives: np.ndarray,
    n_trees: int,
    depth: int,
    learning_rate: float = 0.4,
) -> tuple[Split | float, ...]:
    """Fit trees whose predictions sum to the log odds. Each tree is a Newton step on the logistic loss.

    Features must be small non-negative integers. `positives` and `negatives` count how often each row was observed
    with label 1 and label 0.
    """
    trees, logits = [], np.zeros(len(features))
    for _ in range(n_trees):
        probs = sigmoid(logits)
        counts = positives + negatives
        trees.append(
            _grow_tree(
                features,
                counts * probs - positives,
                counts * probs * (1 - probs),
                depth,
                learning_rate,
            )
        )
        logits += predict(trees[-1], features)
    return tuple(trees)
