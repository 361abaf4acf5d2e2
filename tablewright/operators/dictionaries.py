"""Validate and canonicalize names using manually maintained lookup tables."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, max_by, raise_error, struct, when

from tablewright.operators.joins import (
    anti_join,
    join_group_columns,
    flag_key_membership,
)
from tablewright.operators.quantiles import value_counts


def build_dictionary(
    entries_df: DataFrame,
    raw_col: str = "raw",
    canonical_col: str = "canonical",
    order_col: str = "entry_id",
    accept_canonical: bool = True,
) -> DataFrame:
    """Build a lookup table from `raw` to `canonical` names, keeping the latest entry per raw name by `order_col`.

    With `accept_canonical`, a canonical name with no explicit mapping maps to itself.
    """
    mappings_df = entries_df.select(
        F.col(raw_col).alias("raw"),
        F.col(canonical_col).alias("canonical"),
        F.col(order_col).alias("_order"),
    )
    mappings_df = mappings_df.withColumn("_listed", lit(True))
    if accept_canonical:
        mappings_df = mappings_df.union(
            mappings_df.select("canonical", "canonical", "_order", lit(False))
        )
    resolved_canonical = max_by("canonical", struct("_listed", "_order"))
    return (
        mappings_df.filter(F.col("raw").isNotNull())
        .groupBy("raw")
        .agg(resolved_canonical.alias("canonical"))
    )


def canonicalize(
    df: DataFrame, col: str, dictionary_df: DataFrame, strict: bool = False
) -> DataFrame:
    """Map a column to its canonical names and add a `<col>_unknown` flag.

    Nulls are preserved. Unknown names are left unchanged, or raise an error if `strict` is set.
    """
    lookup_df = dictionary_df.select(
        F.col("raw").alias(col), struct("canonical").alias("_entry")
    )
    is_unknown = F.col(col).isNotNull() & F.col("_entry").isNull()
    fallback = (
        raise_error(concat(lit(f"Unknown {col}: "), col)) if strict else F.col(col)
    )
    mapped_value = when(is_unknown, fallback).otherwise(F.col("_entry.canonical"))
    return (
        join_group_columns(df, lookup_df, [col], "left")
        .withColumns({f"{col}_unknown": is_unknown, col: mapped_value})
        .drop("_entry")
    )


def find_unknown_keys(
    df: DataFrame, col: str, reference_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the non-null values of `col` missing from that column of `reference_df`, with their row count `n`."""
    return anti_join(
        value_counts(df.filter(F.col(col).isNotNull()), [*by, col]), reference_df, [col]
    )


def override_by_membership(
    df: DataFrame, col: str, value: Any, join_key: str, members_df: DataFrame
) -> DataFrame:
    """Set `col` to `value` in the rows whose `join_key` occurs in `members_df`."""
    flagged_df = flag_key_membership(df, members_df, [join_key], "_member")
    return flagged_df.withColumn(
        col, when(F.col("_member"), value).otherwise(F.col(col))
    ).drop("_member")
