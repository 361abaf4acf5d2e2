"""Error metrics for evaluating regression predictions."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
)

from tablewright.functions.logic import alias_columns
from tablewright.operators.quantiles import exact_quantiles


def error_aggregates(actual: str, predicted: str) -> dict[str, Column]:
    """Return aggregate expressions for regression metrics, for use on rows where both values are non-null.

    A metric is null if its denominator is zero or undefined. `mape` is a fraction and skips zero actuals.
    `wape` is the sum of absolute errors divided by the sum of absolute actuals.
    """
    error = col(actual) - col(predicted)
    mse = avg(error * error)
    return {
        "mse": mse,
        "rmse": sqrt(mse),
        "mae": avg(F.abs(error)),
        "mape": avg(F.abs(try_divide(error, actual))),
        "wape": try_divide(F.sum(F.abs(error)), F.sum(F.abs(actual))),
        "r2": 1 - try_divide(mse, var_pop(actual)),
    }


def compute_regression_metrics(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_rows` and the `error_aggregates` per group, ignoring rows where either value is missing."""
    valid_df = df.dropna(subset=[actual, predicted])
    return valid_df.groupBy(*by).agg(
        count("*").alias("n_rows"), *alias_columns(error_aggregates(actual, predicted))
    )


def error_percentiles(
    df: DataFrame,
    actual: str,
    predicted: str,
    percentiles: Sequence[int] = (10, 50, 90),
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute exact percentiles of the absolute error as `ae_p<percentile>` columns."""
    errors_df = df.select(*by, F.abs(col(actual) - col(predicted)).alias("_error"))
    return exact_quantiles(
        errors_df,
        "_error",
        {f"ae_p{percentile}": percentile / 100 for percentile in percentiles},
        by,
    )


def mae_confidence_half_width(
    df: DataFrame, actual: str, predicted: str, confidence: float = 0.95
) -> float | None:
    """Return the half-width of the Student's t confidence interval for the MAE, or None for fewer than two rows.

    This measures uncertainty in the mean absolute error. It is not a prediction interval for individual values.
    """
    abs_error = F.abs(col(actual) - col(predicted))
    n, stddev = df.agg(count(abs_error), stddev_samp(abs_error)).first()
    return (
        student_t_quantile((1 + confidence) / 2, n - 1) * stddev / math.sqrt(n)
        if n >= 2
        else None
    )


def student_t_quantile(probability: float, dof: int) -> float:
    """Return a quantile of Student's t distribution with `dof` degrees of freedom.

    With t = sqrt(dof) * tan(angle), the density is proportional to cos(angle) ** (dof - 1). The density is
    integrated by Gauss-Legendre quadrature, and the angle is found by bisection.
    """
    nodes, weights = np.polynomial.legendre.leggauss(96)

    def integrate_density(angle: float) -> float:
        log_cosines = np.log1p(-2 * np.sin(angle * (nodes + 1) / 4) ** 2)
        return angle * (weights @ np.exp((dof - 1) * log_cosines))

    low = 0.0
    high = min(math.pi / 2, 12 / math.sqrt(dof))
    target_mass = abs(2 * probability - 1) * integrate_density(high)
    for _ in range(64):
        mid = (low + high) / 2
        low, high = (mid, high) if integrate_density(mid) < target_mass else (low, mid)
    return math.copysign(math.sqrt(dof) * math.tan(low), probability - 0.5)
