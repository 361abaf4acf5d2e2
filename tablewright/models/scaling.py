"""Invertible min-max, standard and robust scalers that are fitted once and applied to any DataFrame."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tablewright.functions.logic import quoted
from tablewright.functions.numbers import to_sql_double
from tablewright.operators.quantiles import QUARTILES, exact_quantiles
from tablewright.operators.reshape import melt
from tablewright.runtime import create_local_df
from tablewright.sources.sinks import write_table

_SCHEMA = "scaler string, feature string, centre double, divisor double"


@dataclass(frozen=True)
class ScaleParams:
    """Parameters of the transform `(value - centre) / divisor`.

    When fitted on empty input, both are None and every result is null.
    """

    centre: float | None = None
    divisor: float | None = None

    def apply(self, col: str) -> Column:
        """Scale a column without clipping."""
        return expr(
            f"({quoted(col)} - {to_sql_double(self.centre)}) / {to_sql_double(self.divisor)}"
        )

    def undo(self, col: str) -> Column:
        """Inverse-transform a scaled column back to its original units."""
        return expr(
            f"{quoted(col)} * {to_sql_double(self.divisor)} + {to_sql_double(self.centre)}"
        )


Scaler = dict[str, ScaleParams]


def _build_scale_params(
    centre: float | None, spread: float | None, min_spread: float = 0.0
) -> ScaleParams:
    if centre is None:
        return ScaleParams()
    return ScaleParams(centre, spread if spread > 0 and spread >= min_spread else 1.0)


def fit_minmax(df: DataFrame, cols: Sequence[str], min_range: float = 0.0) -> Scaler:
    """Fit a scaler that maps each column to [0, 1]. The divisor is 1 if the range is zero or below `min_range`."""
    ranges = df.selectExpr(
        *[f"array(double(min({c})), double(max({c})))" for c in map(quoted, cols)]
    ).first()
    return {
        col: (
            ScaleParams()
            if low is None
            else _build_scale_params(low, high - low, min_range)
        )
        for col, (low, high) in zip(cols, ranges)
    }


def fit_standard(df: DataFrame, cols: Sequence[str]) -> Scaler:
    """Fit a scaler that subtracts the mean and divides by the population standard deviation (1 if it is zero)."""
    stats_row = df.selectExpr(
        *[f"array(double(avg({c})), stddev_pop({c}))" for c in map(quoted, cols)]
    ).first()
    return {col: _build_scale_params(*stats) for col, stats in zip(cols, stats_row)}


def fit_robust(df: DataFrame, cols: Sequence[str]) -> Scaler:
    """Fit a scaler that subtracts the exact median and divides by the interquartile range (1 if it is zero)."""
    quartiles = exact_quantiles(
        melt(df, [], cols), "value", {**QUARTILES, "median": 0.5}, ["field"]
    ).collect()
    return dict.fromkeys(cols, ScaleParams()) | {
        row.field: _build_scale_params(row.median, row.q3 - row.q1) for row in quartiles
    }


def save_scalers(spark: SparkSession, scalers: Mapping[str, Scaler], path: str) -> None:
    """Write named scalers to a table with one row per scaler and feature."""
    rows = [
        (name, col, params.centre, params.divisor)
        for name, scaler in scalers.items()
        for col, params in scaler.items()
    ]
    write_table(create_local_df(spark, rows, _SCHEMA), path)


def load_scalers(spark: SparkSession, path: str) -> dict[str, Scaler]:
    """Load the scalers written by `save_scalers`, with each scaler's features sorted by code point."""
    scalers = defaultdict(dict)
    for row in sorted(
        spark.read.schema(_SCHEMA).parquet(path).collect(), key=lambda row: row.feature
    ):
        scalers[row.scaler][row.feature] = ScaleParams(row.centre, row.divisor)
    return scalers
