"""Conditions, flags and value mappings with explicit null handling."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import and_, or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, lit, transform, when

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column. An existing Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(columns: Mapping[str, ColumnLike]) -> list[Column]:
    """Alias each column in the mapping to its key."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Return true if there are none."""
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Return false if there are none."""
    return reduce(or_, conditions, lit(False))


def is_true(condition: Column) -> Column:
    """Coalesce a null condition to false. Filtering on `~is_true(c)` keeps the null rows that `~c` would drop."""
    return coalesce(condition, lit(False))


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 otherwise; never null."""
    return when(condition, 1).otherwise(0)


def mask_values(col: ColumnLike, condition: Column) -> Column:
    """Set values to null where the condition is true, e.g. for sentinels or readings taken in an invalid state."""
    return when(condition, None).otherwise(as_column(col))


def label_by_priority(rules: Mapping[Any, Column], default: Any = None) -> Column:
    """Return the label of the first matching rule, or `default` if none match."""
    return coalesce(
        *[when(condition, label) for label, condition in rules.items()], lit(default)
    )


def recode(col: ColumnLike, mapping: Mapping) -> Column:
    """Replace values according to `mapping`, leaving unmapped values unchanged."""
    col = as_column(col)
    return reduce(
        lambda acc, key: when(col == key, mapping[key]).otherwise(acc), mapping, col
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass the result to `func`.

    Without this, an expression used in the lambda of an array function is re-evaluated for every element.
    """
    return transform(array(value), lambda x: func(x))[0]
