"""String cleaning, splitting and concatenation."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    concat,
    lit,
    regexp_replace,
    replace,
    sort_array,
    split,
    substring,
    transform,
    translate,
    when,
)

from tablewright.functions.logic import ColumnLike, as_column

WHITE_SPACE = r"\p{IsWhite_Space}"


def strip(col: ColumnLike) -> Column:
    """Remove leading and trailing Unicode whitespace; `trim` would leave tabs and newlines."""
    return regexp_replace(
        col, rf"\A{WHITE_SPACE}+|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z", ""
    )


def halve_spaces(col: ColumnLike) -> Column:
    """Replace each pair of spaces with one in a single left-to-right pass, so three spaces become two."""
    return replace(col, lit("  "), lit(" "))


def drop_spaces(col: ColumnLike) -> Column:
    """Remove every space."""
    return translate(col, " ", "")


def drop_newlines(col: ColumnLike) -> Column:
    """Remove every newline."""
    return translate(col, "\n", "")


def empty_to_null(col: ColumnLike) -> Column:
    """Replace empty strings with null."""
    return when(as_column(col) != "", as_column(col))


def clean_text(col: ColumnLike, *steps: Callable[[Column], Column]) -> Column:
    """Apply cleaning steps in order, such as `clean_text("model", drop_newlines, strip, F.upper)`."""
    return reduce(lambda text, step: step(text), steps, as_column(col))


def split_fixed_width(
    col: ColumnLike, positions: Mapping[str, tuple[int, int]]
) -> dict[str, Column]:
    """Split a fixed-width string into fields using 1-based, inclusive (start, end) positions."""
    return {
        name: substring(col, start, end - start + 1)
        for name, (start, end) in positions.items()
    }


def split_part(col: ColumnLike, separator: str, index: int) -> Column:
    """Return the part at the 1-based `index`, counting from the end if negative; an empty string if out of range."""
    return F.split_part(col, lit(separator), lit(index))


def words(col: ColumnLike) -> Column:
    """Split on whitespace, dropping empty tokens."""
    return array_remove(split(col, f"{WHITE_SPACE}+"), "")


def concat_columns(cols: Sequence[ColumnLike], separator: str) -> Column:
    """Concatenate columns with a separator. Unlike `concat_ws`, this returns null if any input is null."""
    return concat(
        cols[0], *[part for col in cols[1:] for part in (lit(separator), col)]
    )


def normalize_tags(
    col: ColumnLike,
    split_pattern: str,
    clean_fn: Callable[[Column], Column] | None = None,
    output_separator: str = "|",
) -> Column:
    """Split on `split_pattern`, clean each tag, and join the distinct tags in code point order."""
    tags = split(col, split_pattern)
    if clean_fn:
        tags = transform(tags, lambda tag: clean_fn(tag))
    return array_join(sort_array(array_distinct(tags)), output_separator)
