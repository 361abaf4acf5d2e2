"""Correlations of one-hot category flags, computed from counts and sums per level.

A flag is 1 where a categorical column equals a given value. Flags are never materialized as separate columns,
so there is no limit on cardinality.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    try_divide,
    zeroifnull,
)

from tablewright.operators.correlation import correlation_matrix, pearson_from_moments
from tablewright.operators.joins import join_group_columns
from tablewright.operators.ranking import rank_rows
from tablewright.operators.reshape import melt, union_all
from tablewright.runtime import repartition_for_fan_out, materialize, materialize_table


def _flag_sum_of_squares(count_col: str) -> Column:
    """Return the centred sum of squares of a flag that is set in `count_col` out of `n_rows` rows."""
    return try_divide(col(count_col) * (col("n_rows") - col(count_col)), col("n_rows"))


def _moments_to_correlations(moments_df: DataFrame) -> DataFrame:
    r = pearson_from_moments().alias("r")
    sorted_fields = [
        least("a", "b").alias("field_a"),
        greatest("a", "b").alias("field_b"),
    ]
    return moments_df.select(
        *sorted_fields, zeroifnull("n_rows").cast("bigint").alias("n_rows"), r
    )


def _correlate_flag_pairs(df: DataFrame, n_categories: int) -> DataFrame:
    patterns_df = materialize(df.groupBy("flags").agg(F.sum("weight").alias("weight")))
    levels_df = patterns_df.select(explode(array_compact("flags")).alias("a"), "weight")
    levels_df = materialize_table(
        rank_rows(levels_df.groupBy("a").agg(F.sum("weight").alias("n_a")), ["a"])
    )
    preceding_ranks_df = repartition_for_fan_out(
        levels_df.filter("rank > 1")
    ).selectExpr("a", "n_a", "explode(sequence(1, rank - 1)) AS rank")
    pairs_df = join_group_columns(
        preceding_ranks_df,
        levels_df.selectExpr("a AS b", "n_a AS n_b", "rank"),
        ["rank"],
    )

    pairs_sql = ", ".join(
        f"sort_array(array(flags[{i}], flags[{j}]))"
        for i, j in combinations(range(n_categories), 2)
    )
    cooccurrence_df = patterns_df.selectExpr(
        f"explode(CAST(array({pairs_sql}) AS array<array<string>>)) AS met", "weight"
    )
    cooccurrence_df = cooccurrence_df.groupBy(
        col("met")[1].alias("a"), col("met")[0].alias("b")
    ).agg(F.sum("weight").alias("n_both"))
    pairs_df = join_group_columns(
        pairs_df.join(cooccurrence_df, ["a", "b"], "left"),
        patterns_df.agg(F.sum("weight").alias("n_rows")),
        [],
    )
    moments = {
        "squares_a": _flag_sum_of_squares("n_a"),
        "squares_b": _flag_sum_of_squares("n_b"),
        "varies": lit(True),
    }
    return _moments_to_correlations(
        pairs_df.withColumns(
            moments | {"products": expr("zeroifnull(n_both) - n_a * n_b / n_rows")}
        )
    )


def _correlate_flags_with_numeric(
    df: DataFrame, numeric_cols: Sequence[str]
) -> DataFrame:
    values_df = melt(df, ["flags", "weight"], numeric_cols, "b").withColumn(
        "weight", expr("nvl2(value, weight, 0)")
    )
    stats_df = values_df.groupBy("b").agg(
        F.sum("weight").alias("n_rows"),
        expr("try_divide(sum(weight * value), sum(weight)) AS mean"),
        expr("min(value) < max(value) AS varies"),
    )
    centred_df = join_group_columns(
        values_df, materialize_table(stats_df), ["b"]
    ).withColumn("value", expr("value - mean"))
    squares_df = centred_df.groupBy("b").agg(
        expr("sum(weight * value * value) AS squares_b")
    )
    grouped_by_level = centred_df.withColumn(
        "a", explode(array_compact("flags"))
    ).groupBy("a", "b", "n_rows", "varies")
    sums_df = grouped_by_level.agg(
        F.sum("weight").alias("n_a"), expr("sum(weight * value) AS products")
    )
    return _moments_to_correlations(
        join_group_columns(sums_df, squares_df, ["b"]).withColumn(
            "squares_a", _flag_sum_of_squares("n_a")
        )
    )


def attribute_correlations(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    weight_col: str,
) -> DataFrame:
    """Compute `correlation_matrix` over the numeric columns and a `<category>_<value>` flag per non-null level."""
    flags = array(
        *[
            concat(lit(f"{name}_"), col(name).cast("string"))
            for name in categorical_cols
        ]
    )
    double_cols = [col(name).cast("double") for name in numeric_cols]
    encoded_df = materialize_table(
        df.select(
            *double_cols,
            flags.alias("flags"),
            col(weight_col).cast("double").alias("weight"),
        )
    )
    return union_all(
        correlation_matrix(encoded_df, numeric_cols, "weight"),
        _correlate_flags_with_numeric(encoded_df, numeric_cols),
        _correlate_flag_pairs(encoded_df, len(categorical_cols)),
    )
