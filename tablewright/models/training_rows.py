"""Preparation and partitioning of training data for iterative MLlib algorithms."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, count, expr, xxhash64

from tablewright.functions.logic import alias_columns, quoted
from tablewright.runtime import materialize

SINGLE_TASK_MAX_ROWS = 2_000
MAX_ROWS_PER_TASK = 2_000_000
DUPLICATES_PER_BATCH = 1_024
LARGE_FOREST_ROWS = 100_000
LARGE_FOREST_SINGLE_TASK_MAX_ROWS = 45_000


def feature_array(features: Sequence[str]) -> Column:
    """Combine the feature columns into an array of doubles."""
    return expr(f"CAST(array({', '.join(map(quoted, features))}) AS array<double>)")


def estimate_num_partitions(rows: int, rows_for_one: int = SINGLE_TASK_MAX_ROWS) -> int:
    """Return the number of partitions to use for the given row count.

    MLlib seeds each partition separately, so the result must not depend on the cluster. Every iteration incurs
    per-task overhead, so partitions grow in both size and number until they reach `MAX_ROWS_PER_TASK`.
    """
    return math.ceil(max(math.sqrt(rows / rows_for_one), rows / MAX_ROWS_PER_TASK))


def _deduplicate_with_weights(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    return materialize(
        df.groupBy(*alias_columns(columns)).agg(count("*").alias("weight"))
    )


def _repartition_deterministically(
    rows: DataFrame, num_partitions: int, sort_cols: Sequence[Column] = ()
) -> DataFrame:
    """Partition and sort rows by value, so that a seeded fit is independent of input partitioning and order."""
    partitioned_df = rows.repartition(
        num_partitions, *rows.columns
    ).sortWithinPartitions(*sort_cols, xxhash64(*rows.columns))
    return partitioned_df.withColumn("features", array_to_vector(col("features")))


def build_weighted_examples(
    df: DataFrame,
    features: Column,
    label: Column | None = None,
    rows_for_one: int = SINGLE_TASK_MAX_ROWS,
) -> DataFrame | None:
    """Return distinct `features` (vector) and `label` rows with their count as `weight`, or None for empty input.

    Duplicates are aggregated before the shuffle, so they add no cost. This suits algorithms that sum over
    rows, but not those that sample them.
    """
    weighted_df = _deduplicate_with_weights(
        df,
        {"features": features}
        | ({} if label is None else {"label": label.cast("double")}),
    )
    num_partitions = estimate_num_partitions(weighted_df.count(), rows_for_one)
    return (
        _repartition_deterministically(weighted_df, num_partitions)
        if num_partitions
        else None
    )


def _order_features_by_cardinality(rows: DataFrame) -> list[Column]:
    """Return the features by ascending approximate cardinality, as sort keys that keep similar rows adjacent."""
    features = [col("features")[i] for i in range(len(rows.first().features))]
    cardinalities = rows.agg(
        *[approx_count_distinct(feature, 0.2) for feature in features]
    ).first()
    return [
        features[i]
        for i in sorted(range(len(features)), key=lambda i: cardinalities[i])
    ]


def build_unweighted_examples(
    df: DataFrame, features: Column, deep_trees: bool = False, **extra_cols: Column
) -> DataFrame | None:
    """Return `features` (vector) and `extra_cols` for every input row, or None for empty input.

    Bootstrapping must sample each duplicate independently. Duplicates are shuffled as batches with a count,
    which are distributed across partitions and then exploded back into rows.

    On large inputs, `deep_trees` have many nodes, and every task builds and shuffles a histogram per node. They
    therefore use fewer partitions, with similar rows adjacent to keep their histograms in the CPU cache. That
    result is materialized because MLlib scans its input several times and would otherwise repeat the sort.
    """
    weighted_df = _deduplicate_with_weights(df, {"features": features, **extra_cols})
    row_count = weighted_df.agg(F.sum("weight")).first()[0]
    if not row_count:
        return None
    batches_df = weighted_df.selectExpr(
        "*", f"explode(sequence(1, weight, {DUPLICATES_PER_BATCH})) AS first_copy"
    )
    explode_expr = f"explode(sequence(first_copy, least(weight, first_copy + {DUPLICATES_PER_BATCH - 1})))"
    if deep_trees and row_count > LARGE_FOREST_ROWS:
        partitioned_df = _repartition_deterministically(
            batches_df,
            estimate_num_partitions(row_count, LARGE_FOREST_SINGLE_TASK_MAX_ROWS),
            _order_features_by_cardinality(weighted_df),
        )
        return materialize(
            partitioned_df.selectExpr("*", explode_expr).select("features", *extra_cols)
        )
    return (
        _repartition_deterministically(batches_df, estimate_num_partitions(row_count))
        .selectExpr("*", explode_expr)
        .select("features", *extra_cols)
    )
