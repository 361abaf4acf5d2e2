"""Skew-tolerant equi-joins.

Nothing here forces a broadcast. Spark broadcasts a side only while its size is under
`spark.sql.autoBroadcastJoinThreshold`, and otherwise shuffles both sides and splits skewed partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, lit, zeroifnull

from tablewright.functions.logic import label_by_priority, alias_columns, quoted
from tablewright.runtime import materialize


def join_group_columns(
    df: DataFrame, groups_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join group-level columns onto each row, using null-safe equality on the join keys.

    A plain join would reuse the partitioning of the aggregation that produced `groups_df`, which prevents adaptive
    query execution (AQE) from splitting skewed partitions. The null-safe join adds its own shuffles, which AQE can
    split. If `keys` is empty, the single row of `groups_df` is added as literal columns.
    """
    if not keys:
        global_row = groups_df.first() or [None] * len(groups_df.columns)
        return df.withColumns(
            {
                f.name: lit(v).cast(f.dataType)
                for f, v in zip(groups_df.schema, global_row)
            }
        )
    aliases = {key: f"_group_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in aliases.items()
    )
    return df.join(
        groups_df.withColumnsRenamed(aliases), expr(join_condition), how
    ).drop(*aliases.values())


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct key combinations that contain no nulls."""
    return (
        df.select(*keys)
        .filter(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))
        .distinct()
    )


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in `other`. Null keys never match."""
    return join_group_columns(df, distinct_keys(other, keys), keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in `other`, including rows with a null key."""
    return join_group_columns(df, distinct_keys(other, keys), keys, "left_anti")


def flag_key_membership(
    df: DataFrame, other: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's key exists in `other`."""
    joined_df = join_group_columns(
        df, distinct_keys(other, keys).withColumn(flag_col, lit(True)), keys, "left"
    )
    return joined_df.withColumn(flag_col, col(flag_col).isNotNull())


def with_group_aggregates(
    input_df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window, this does not need a whole group in one task."""
    return join_group_columns(
        input_df, input_df.groupBy(*keys).agg(*alias_columns(aggregates)), keys
    )


def filter_groups(df: DataFrame, keys: Sequence[str], having: Column) -> DataFrame:
    """Keep all rows of the groups that satisfy an aggregate condition, such as `F.count("*") >= 5`."""
    matching_keys_df = (
        df.groupBy(*keys).agg(having.alias("_kept")).filter("_kept").drop("_kept")
    )
    return join_group_columns(df, matching_keys_df, keys, "left_semi")


def inner_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    suffixes: tuple[str, str] = ("_left", "_right"),
) -> DataFrame:
    """Inner-join two tables, adding suffixes to overlapping non-key columns. Null keys never match."""
    overlapping_cols = set(left.columns) & set(right.columns) - set(keys)
    left, right = (
        side.withColumnsRenamed({name: name + suffix for name in overlapping_cols})
        for side, suffix in zip((left, right), suffixes)
    )
    # A plain join would push null filters into `right`, and a plan that uses it twice would scan it twice.
    return join_group_columns(left.dropna(subset=list(keys)), right, keys)


def join_dimensions(
    fact: DataFrame, *dimensions: tuple[DataFrame, Mapping[str, str]]
) -> DataFrame:
    """Left-join dimension tables in order. Each is paired with a mapping from fact keys to dimension keys."""
    for dimension, key_mapping in dimensions:
        renamed_df = dimension.withColumnsRenamed(
            {dim_key: fact_key for fact_key, dim_key in key_mapping.items()}
        )
        fact = fact.join(renamed_df, list(key_mapping), "left")
    return fact


def natural_right_join(
    left: DataFrame, right: DataFrame, null_safe: bool = True
) -> DataFrame:
    """Right-join two tables, using all their common columns as join keys."""
    join_keys = [name for name in right.columns if name in left.columns]
    if not join_keys:
        raise ValueError("The tables share no column to join on.")
    return (
        join_group_columns(right, left, join_keys, "left")
        if null_safe
        else right.join(left, join_keys, "left")
    )


def reconcile(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    counts: tuple[str, str],
    sides: tuple[str, str],
) -> DataFrame:
    """Compare counts from two sources with a full outer join, adding `difference` and `status`.

    A missing count is treated as 0. The status is `equal`, `different`, or `<side>_only` if just one side is present.
    """
    n_left, n_right = map(col, counts)
    rules = {
        f"{sides[0]}_only": n_right.isNull(),
        f"{sides[1]}_only": n_left.isNull(),
        "equal": n_left == n_right,
    }
    return left.join(right, list(keys), "full").withColumns(
        {
            "difference": zeroifnull(n_left) - zeroifnull(n_right),
            "status": label_by_priority(rules, "different"),
        }
    )


def prune_to_shared_keys(
    fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Keep the fact rows that match every dimension, then drop unreferenced dimension rows.

    `dimensions` maps each foreign key column to its dimension table.
    """
    for key, dimension in dimensions.items():
        fact = semi_join(fact, dimension, [key])
    fact = materialize(fact)
    return fact, {
        key: semi_join(dimension, fact, [key]) for key, dimension in dimensions.items()
    }


def compare_domains(
    left: DataFrame,
    right: DataFrame,
    cols: Sequence[str],
    sides: tuple[str, str] = ("left", "right"),
) -> DataFrame:
    """Return the distinct values across both tables, with `<side>_rows` and `presence` (`both` or `<side>_only`)."""
    tagged_df = left.select(*cols, lit(True).alias("_left")).union(
        right.select(*cols, lit(False))
    )
    n_left = count_if("_left")
    n_right = count_if(~col("_left"))
    presence = label_by_priority(
        {f"{sides[0]}_only": n_right == 0, f"{sides[1]}_only": n_left == 0}, "both"
    )
    return tagged_df.groupBy(*cols).agg(
        n_left.alias(f"{sides[0]}_rows"),
        n_right.alias(f"{sides[1]}_rows"),
        presence.alias("presence"),
    )
