"""Column renaming, selection and casting, plus unions, pivots and unpivots."""

import re
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, inline, lit, struct
from pyspark.sql.types import DataType

from tablewright.functions.logic import ColumnLike, as_column, quoted


def rename_by_rule(df: DataFrame, rename_fn: Callable[[str], str]) -> DataFrame:
    """Rename every column by applying `rename_fn` to its name. The resulting names must be unique."""
    new_names = [rename_fn(name) for name in df.columns]
    if len(set(new_names)) < len(new_names):
        raise ValueError(f"The rule gives several columns the same name: {new_names}")
    return df.toDF(*new_names)


def select_columns(
    df: DataFrame, pattern: str = "", types: type | tuple[type, ...] = DataType
) -> list[str]:
    """Return the names of the columns that match a regular expression and have one of the given data types."""
    return [
        f.name
        for f in df.schema
        if re.search(pattern, f.name) and isinstance(f.dataType, types)
    ]


def cast_columns(
    df: DataFrame, types: Mapping[str, str], lenient: bool = False
) -> DataFrame:
    """Cast columns. If `lenient`, scan the data once first and skip columns in which any value fails to cast."""
    if lenient and types:
        failure_counts = [
            f"count({quoted(c)}) - count(try_cast({quoted(c)} AS {dtype}))"
            for c, dtype in types.items()
        ]
        types = {
            c: dtype
            for (c, dtype), n_failed in zip(
                types.items(), df.selectExpr(*failure_counts).first()
            )
            if not n_failed
        }
    return df.withColumns(
        {c: F.col(quoted(c)).cast(dtype) for c, dtype in types.items()}
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated exactly once per row, for expensive expressions such as document parsing.

    With a plain `withColumn`, the optimizer inlines the expression into every filter that references it. Wrapping
    it in a generator prevents this.
    """
    return df.withColumn(name, explode(array(expr)))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    cols: Sequence[str],
    field_col: str = "field",
    value_col: str = "value",
) -> DataFrame:
    """Unpivot from wide to long format, with one row per input row and column, including nulls."""
    return df.unpivot(
        [quoted(c) for c in id_cols], [quoted(c) for c in cols], field_col, value_col
    )


def transpose_keyed(
    df: DataFrame,
    pivot_col: str,
    pivot_values: Sequence,
    by: Sequence[str] = (),
    field_col: str = "field",
) -> DataFrame:
    """Transpose each group so that `pivot_values` become columns. `pivot_col` must be unique within a group."""
    id_cols = [*by, pivot_col]
    long_df = melt(
        df, id_cols, [c for c in df.columns if c not in id_cols], field_col, "_value"
    )
    return (
        long_df.groupBy(*by, field_col)
        .pivot(pivot_col, list(pivot_values))
        .agg(F.max("_value"))
    )


def unpivot_by_entity(
    df: DataFrame,
    entity_col: str,
    entities: Mapping[str, Mapping[str, ColumnLike]],
    id_cols: Sequence[str],
) -> DataFrame:
    """Unpivot to one row per input row and entity, with `id_cols`, the entity name and the entity's columns.

    `entities` maps each entity to its `{output column: source}` mapping. This does not require a shuffle.
    """
    fields = list(next(iter(entities.values())))
    entity_structs = [
        struct(
            lit(entity).alias(entity_col),
            *[as_column(sources[field]).alias(field) for field in fields],
        )
        for entity, sources in entities.items()
    ]
    return df.select(*id_cols, inline(array(*entity_structs)))


def pad_categories(
    df: DataFrame, keys: Sequence[str], col: str, categories: Sequence
) -> DataFrame:
    """Append a null-filled placeholder row for each distinct key and category, so that charts show every category."""
    return union_all(
        df, df.select(*keys).distinct().withColumn(col, explode(lit(list(categories))))
    )
