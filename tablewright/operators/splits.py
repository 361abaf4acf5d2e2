"""Train/test splits. Each split function adds a `split` column (`train` or `test`) and keeps every row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, isnull, least, lit, when

from tablewright.functions.logic import quoted
from tablewright.functions.numbers import deterministic_uniform
from tablewright.operators.joins import join_group_columns, distinct_keys
from tablewright.operators.series import Series, number_rows, split_long_series
from tablewright.runtime import materialize_table

TRAIN_FILTER = "split = 'train'"
TEST_FILTER = "split = 'test'"


def split_by_condition(df: DataFrame, is_train: Column) -> DataFrame:
    """Assign rows matching `is_train`, such as those before a date, to `train` and all others to `test`."""
    return df.withColumn("split", when(is_train, "train").otherwise("test"))


def split_random(
    df: DataFrame,
    train_fraction: float,
    seed: int,
    id_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Split randomly by hashing `id_cols` (all columns by default).

    The split is deterministic for a given seed regardless of row order or partitioning, and duplicate rows
    always get the same split.
    """
    return split_by_condition(
        df,
        deterministic_uniform(seed, *map(quoted, id_cols or df.columns))
        < train_fraction,
    )


def split_by_position(
    df: DataFrame, series: Series, train_fraction: float
) -> DataFrame:
    """Assign the first `floor(train_fraction * n)` of each series' `n` rows to `train`."""
    numbered = number_rows(df, series, "_at", "_length")
    return split_by_condition(
        numbered, col("_at") <= floor(col("_length") * train_fraction)
    ).drop("_at", "_length")


def time_cutoffs(
    timestamps: DataFrame, series: Series, train_fraction: float
) -> DataFrame:
    """Return each series' `cutoff`: of its `n` distinct timestamps, the one at 0-based index `floor(train_fraction * n)`."""
    numbered = number_rows(timestamps, series, "_at", "_length")
    cutoffs = numbered.filter(
        col("_at") == least(floor(col("_length") * train_fraction) + 1, "_length")
    )
    return cutoffs.select(*series.keys, col(series.order[0]).alias("cutoff"))


def split_by_time(
    df: DataFrame, ts_col: str, train_fraction: float, keys: Sequence[str] = ()
) -> DataFrame:
    """Assign rows at or before the `time_cutoffs` cutoff to `train`, so equal timestamps in a series share a split."""
    timestamps, series = split_long_series(
        df.filter(col(ts_col).isNotNull()).select(*keys, ts_col).distinct(),
        keys,
        [ts_col],
    )
    joined = join_group_columns(
        df, time_cutoffs(timestamps, series, train_fraction), keys, "left"
    )
    return split_by_condition(joined, col(ts_col) <= col("cutoff")).drop("cutoff")


def split_by_group(
    df: DataFrame, keys: Sequence[str], held_out: DataFrame
) -> DataFrame:
    """Assign the entire groups listed in `held_out` to `test`, such as flights that must be excluded from training."""
    test_keys = materialize_table(
        distinct_keys(held_out, keys).withColumn("_held_out", lit(True))
    )
    return split_by_condition(
        join_group_columns(df, test_keys, keys, "left"), isnull("_held_out")
    ).drop("_held_out")
