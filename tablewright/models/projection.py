"""Principal component analysis (PCA) of standardised columns."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tablewright.functions.logic import quoted
from tablewright.functions.numbers import to_sql_double
from tablewright.operators.correlation import collect_moments
from tablewright.runtime import create_local_df
from tablewright.sources.sinks import write_table

_SCHEMA = (
    "features array<string>, n_rows bigint, means array<double>, deviations array<double>, "
    "directions array<array<double>>, variances array<double>"
)


@dataclass(frozen=True)
class Projection:
    """Unit-length principal axes sorted by descending variance, each with a positive largest-magnitude loading."""

    features: Sequence[str]
    n_rows: int
    means: Sequence[float]
    deviations: Sequence[float]
    directions: Sequence[Sequence[float]]
    variances: Sequence[float]

    def scores(self, k: int) -> dict[str, Column]:
        """Return the score columns `pc1` to `pc<k>`. Features that were constant during fitting contribute 0."""
        scores = {}
        for component, direction in enumerate(self.directions[:k], start=1):
            terms = [
                f"({quoted(feature)} - {to_sql_double(mean)}) * {to_sql_double(loading / stddev)}"
                for feature, mean, stddev, loading in zip(
                    self.features, self.means, self.deviations, direction
                )
                if stddev > 0
            ]
            scores[f"pc{component}"] = expr(" + ".join(["0D", *terms]))
        return scores

    def loadings(self, spark: SparkSession) -> DataFrame:
        """Return one row per component and feature with its loading and the explained and cumulative variance ratios."""
        total_variance = sum(self.variances)
        variance_pairs = zip(self.variances, np.cumsum(self.variances))
        variance_ratios = [
            (
                (variance / total_variance, cumulative / total_variance)
                if total_variance
                else (None, None)
            )
            for variance, cumulative in variance_pairs
        ]
        rows = [
            (component, feature, loading, *ratios)
            for component, (direction, ratios) in enumerate(
                zip(self.directions, variance_ratios), start=1
            )
            for feature, loading in zip(self.features, direction)
        ]
        schema = "component int, feature string, loading double, explained double, cumulative double"
        return create_local_df(spark, rows if self.n_rows else [], schema)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the means, standard deviations and principal axes to `path`."""
        row = (
            list(self.features),
            self.n_rows,
            self.means,
            self.deviations,
            self.directions,
            self.variances,
        )
        write_table(create_local_df(spark, [row], _SCHEMA), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Projection":
        """Load a projection written by `save`."""
        return cls(*spark.read.schema(_SCHEMA).parquet(path).first())


def fit_projection(df: DataFrame, features: Sequence[str]) -> Projection:
    """Fit the principal components from the correlation matrix, which Spark computes in a single pass."""
    moments = collect_moments(df, features)
    variances, eigenvectors = np.linalg.eigh(moments.correlation)
    directions = [
        vector * np.sign(vector[np.argmax(np.abs(vector))])
        for vector in eigenvectors.T[::-1]
    ]
    return Projection(
        features,
        moments.n,
        moments.mean.tolist(),
        moments.deviation.tolist(),
        [direction.tolist() for direction in directions],
        np.maximum(variances[::-1], 0.0).tolist(),
    )
