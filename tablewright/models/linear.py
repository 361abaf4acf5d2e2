"""Multi-target linear models.

Spark computes the covariance matrix in a single pass. Every fit, boosting step and validation error is derived
from that matrix, so additional targets or steps need no further passes over the data.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tablewright.functions.logic import quoted
from tablewright.functions.numbers import to_sql_double
from tablewright.operators.correlation import Moments, collect_moments
from tablewright.runtime import create_local_df, map_concurrently
from tablewright.sources.sinks import write_table

_SCHEMA = (
    "features array<string>, targets array<string>, intercepts array<double>, slopes array<array<double>>, "
    "steps array<int>"
)


@dataclass(frozen=True)
class LinearModel:
    """The intercept, slopes and training step count for each target. A model fitted on empty input predicts null."""

    features: Sequence[str]
    targets: Sequence[str]
    intercepts: Sequence[float | None]
    slopes: Sequence[Sequence[float]]
    steps: Sequence[int]

    def prediction(self, target: str) -> Column:
        """Return an expression that predicts `target` from the feature columns."""
        target_idx = self.targets.index(target)
        terms = [
            f"{to_sql_double(slope)} * {quoted(name)}"
            for name, slope in zip(self.features, self.slopes[target_idx])
            if slope
        ]
        return expr(" + ".join([to_sql_double(self.intercepts[target_idx]), *terms]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the coefficients to `path`."""
        row = (self.features, self.targets, self.intercepts, self.slopes, self.steps)
        write_table(create_local_df(spark, [row], _SCHEMA), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a model written by `save`."""
        return cls(*spark.read.schema(_SCHEMA).parquet(path).first())


def _from_standardised(
    features: Sequence[str],
    targets: Sequence[str],
    moments: Moments,
    weights: np.ndarray,
    steps: Sequence[int],
) -> LinearModel:
    n_features = len(features)
    slopes = weights * moments.scale[n_features:] / moments.scale[:n_features, None]
    intercepts = (
        moments.mean[n_features:] - moments.mean[:n_features] @ slopes
    ).tolist()
    fitted_intercepts = intercepts if moments.n else [None] * len(targets)
    return LinearModel(
        list(features), list(targets), fitted_intercepts, slopes.T.tolist(), list(steps)
    )


def fit_ridge(
    df: DataFrame,
    features: Sequence[str],
    targets: Sequence[str],
    penalty: float = 1e-4,
    feature_penalties: Mapping[str, float] | None = None,
) -> LinearModel:
    """Fit a ridge regression. The L2 penalty on the standardised slopes keeps the fit stable under collinearity.

    `feature_penalties` adds per-feature penalties on the unstandardised slopes. These shrink features with little
    observed variance and barely affect those observed over their full range.
    """
    moments = collect_moments(df, [*features, *targets])
    n_features = len(features)
    corr = moments.correlation
    scaled_penalties = (
        np.array([(feature_penalties or {}).get(name, 0.0) for name in features])
        / moments.scale[:n_features] ** 2
    )
    weights = np.linalg.solve(
        corr[:n_features, :n_features] + np.diag(penalty + scaled_penalties),
        corr[:n_features, n_features:],
    )
    return _from_standardised(features, targets, moments, weights, [1] * len(targets))


def fit_boosted(
    train_df: DataFrame,
    validation_df: DataFrame,
    features: Sequence[str],
    targets: Sequence[str],
    learning_rate: float = 0.1,
    max_steps: int = 2_000,
    patience: int = 25,
) -> LinearModel:
    """Fit a linear model by componentwise L2 boosting (Bühlmann, 2006) with early stopping.

    Each step updates the slope with the largest absolute gradient, scaled by `learning_rate`. Training stops for a
    target once its validation error has not improved for `patience` steps, and the slopes from its best step are kept.
    If the validation set is empty, the training error is used instead.
    """
    cols = [*features, *targets]
    n_features = len(features)
    train_moments, validation_moments = map_concurrently(
        train_df.sparkSession,
        lambda df: collect_moments(df, cols),
        [train_df, validation_df],
    )
    validation_moments = validation_moments if validation_moments.n else train_moments
    mean_shift = validation_moments.mean - train_moments.mean
    validation_gram = (
        validation_moments.covariance + np.outer(mean_shift, mean_shift)
    ) / np.outer(train_moments.scale, train_moments.scale)
    corr = train_moments.correlation

    weights = np.zeros((n_features, len(targets)))
    best_steps = [0] * len(targets)
    for target_idx in range(len(targets) if n_features else 0):
        # Represent the residual as a linear combination of the standardised columns: target minus weighted features.
        residual = np.eye(len(cols))[n_features + target_idx]
        best_error = residual @ validation_gram @ residual
        for step in range(1, max_steps + 1):
            gradient = corr[:n_features] @ residual
            best_feature = np.argmax(np.abs(gradient))
            residual[best_feature] -= learning_rate * gradient[best_feature]
            error = residual @ validation_gram @ residual
            if error < best_error:
                best_error, weights[:, target_idx], best_steps[target_idx] = (
                    error,
                    -residual[:n_features],
                    step,
                )
            elif step - best_steps[target_idx] >= patience:
                break
    return _from_standardised(features, targets, train_moments, weights, best_steps)
