"""Ranking, top-k selection and deduplication by key."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, row_number

from tablewright.functions.logic import ColumnLike, is_true
from tablewright.operators.joins import join_group_columns
from tablewright.operators.series import number_rows, split_long_series


def top_k(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    k: int,
    by: Sequence[str] = (),
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top `k` rows overall or per group, ranked from 1.

    Each task keeps only its local top `k` rows per group before the shuffle, which limits the impact of skew.
    Spark does this for `k` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000 by default).
    """
    if not by:
        df = df.orderBy(*order_by).limit(k)
    return df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    ).filter(col(rank_col) <= k)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Keep one row per key with the highest `version_col`, dropping superseded and redelivered records."""
    return top_k(df, [desc(version_col)], 1, keys, "_rank").drop("_rank")


def filter_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_col: str, earliest: bool = False
) -> DataFrame:
    """Keep the rows with the highest `version_col` per key (the lowest if `earliest`), including ties."""
    target_version = (F.min if earliest else F.max)(version_col).alias(version_col)
    return join_group_columns(
        df, df.groupBy(*keys).agg(target_version), [*keys, version_col], "left_semi"
    )


def rank_rows(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    by: Sequence[str] = (),
    rank_col: str = "rank",
) -> DataFrame:
    """Assign row numbers starting at 1, overall or per group. Scales to groups of any size."""
    split_df, series = split_long_series(df, by, order_by)
    return series.unsplit(number_rows(split_df, series, rank_col))


def slice_rows(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    offset: int,
    n: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Skip `offset` rows and return the next `n`, overall or per group."""
    return (
        rank_rows(df, order_by, by, "_rank")
        .filter(col("_rank").between(offset + 1, offset + n))
        .drop("_rank")
    )


def get_most_frequent_key(df: DataFrame, key: str) -> Any:
    """Return the most frequent non-null key, or None if there is none. Ties resolve to the smallest key."""
    counts_df = (
        df.filter(col(key).isNotNull()).groupBy(key).agg(count("*").alias("_rows"))
    )
    top_row = counts_df.orderBy(desc("_rows"), key).first()
    return top_row[key] if top_row else None


def drop_most_frequent_key(df: DataFrame, key: str) -> DataFrame:
    """Drop the rows with the most frequent key, such as a shared guest account. Rows with null keys are kept."""
    return df.filter(~is_true(col(key) == lit(get_most_frequent_key(df, key))))
