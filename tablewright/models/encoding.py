"""One-hot and label encoding for categorical columns."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, inline, struct

from tablewright.functions.logic import flag, quoted
from tablewright.operators.joins import distinct_keys
from tablewright.operators.ranking import rank_rows
from tablewright.runtime import collect_bounded

MAX_LEVELS = 1_000

Vocabulary = Mapping[str, Sequence[Any]]


def fit_vocabulary(
    df: DataFrame, cols: Sequence[str], max_levels: int = MAX_LEVELS
) -> dict[str, list]:
    """Collect the sorted distinct non-null values of each column in a single pass.

    Each value becomes a one-hot column, so the total cardinality must not exceed `max_levels`.
    """
    if not cols:
        return {}
    masked_structs = [
        struct(
            *[expr(f"if({c == active_col}, {quoted(c)}, NULL)").alias(c) for c in cols]
        )
        for active_col in cols
    ]
    levels = df.select(inline(array(*masked_structs))).dropna(how="all").distinct()
    rows = collect_bounded(levels, max_levels, f"category levels in {', '.join(cols)}")
    return {
        col: sorted(row[col] for row in rows if row[col] is not None) for col in cols
    }


def one_hot_column_name(col: str, level: Any) -> str:
    """Return `<col>_<level>`, formatting whole-number floats without decimals."""
    return f"{col}_{int(level) if isinstance(level, float) and level.is_integer() else level}"


def one_hot(vocabulary: Vocabulary) -> dict[str, Column]:
    """Build a 0/1 indicator for each column and level.

    Null and unseen values encode as all zeros, so the schema stays the same at scoring time.
    """
    return {
        one_hot_column_name(col, level): flag(F.col(quoted(col)) == level)
        for col, levels in vocabulary.items()
        for level in levels
    }


def build_label_index(
    df: DataFrame, col: str, by: Sequence[str] = (), name: str = "label_index"
) -> DataFrame:
    """Index the distinct labels from 0 in code point order. Join on the label to encode, or on the index to decode."""
    ranked = rank_rows(distinct_keys(df, [*by, col]), [col], by, name)
    return ranked.withColumn(name, (F.col(name) - 1).cast("int"))
