"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tablewright.functions.logic import alias_columns, quoted
from tablewright.operators.series import with_running_total, split_long_series
from tablewright.runtime import materialize

QUARTILES = {"q1": 0.25, "q3": 0.75}


def value_counts(df: DataFrame, cols: Sequence[str], **aggregates: Column) -> DataFrame:
    """Count the rows for each distinct combination of `cols` as `n`, along with any additional aggregates."""
    return df.groupBy(*cols).agg(count("*").alias("n"), *alias_columns(aggregates))


def exact_quantiles(
    df: DataFrame,
    col: str,
    levels: Mapping[str, float],
    by: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Compute linearly interpolated quantiles of the non-null values, one column per named level.

    Spark's `percentile` holds all distinct values of a group in the memory of one task. This function counts
    the values first, then locates each rank with a cumulative sum that can be distributed across tasks.
    `aggregates` are computed over the value counts, with each value's frequency in `n`.
    """
    counts = materialize(value_counts(df.filter(F.col(col).isNotNull()), [*by, col]))
    return quantiles_from_counts(counts, col, levels, by, **aggregates)


def quantiles_from_counts(
    counts: DataFrame,
    col: str,
    levels: Mapping[str, float],
    by: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Compute `exact_quantiles` from a frequency table with one row per group and value, and its count in `n`."""
    counts, series = split_long_series(counts, by, [col])
    cumulative_df = with_running_total(counts, series, "n", "_through", total="_total")
    quantiles = {name: _quantile(quoted(col), level) for name, level in levels.items()}
    return cumulative_df.groupBy(*by).agg(
        *alias_columns(quantiles), *alias_columns(aggregates)
    )


def _quantile(col: str, level: float) -> Column:
    if not 0 <= level <= 1:
        raise ValueError(f"A quantile level lies between 0 and 1, not at {level}.")
    rank = f"((_total - 1) * double({level!r}))"
    lower, upper = (
        f"double(min(if(_through > {round_fn}({rank}), {col}, NULL)))"
        for round_fn in ("floor", "ceil")
    )
    return expr(f"{lower} + ({upper} - {lower}) * max({rank} - floor({rank}))")
