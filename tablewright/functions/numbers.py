"""Numeric parsing, arithmetic and formatting."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    expr,
    lit,
    lpad,
    pmod,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from tablewright.functions.logic import ColumnLike, as_column, quoted

INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def to_sql_double(value: float | None) -> str:
    """Format a float as a SQL double that round-trips exactly. Large expressions build much faster as SQL strings."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def finite_or_null(col: ColumnLike) -> Column:
    """Replace NaN and +/-infinity with null. Spark sorts NaN above infinity, so one comparison covers all three."""
    return when(F.abs(col) < float("inf"), as_column(col))


def parse_decimal(col: ColumnLike) -> Column:
    """Parse a string such as `-12.5` as a double; null for other formats, including spaces, commas or exponents."""
    return when(
        as_column(col).rlike(DECIMAL_PATTERN), as_column(col).try_cast("double")
    )


def parse_integer(col: ColumnLike) -> Column:
    """Parse a string such as `-12` as a bigint; null for other formats."""
    return when(
        as_column(col).rlike(INTEGER_PATTERN), as_column(col).try_cast("bigint")
    )


def sum_or_zero(col: ColumnLike) -> Column:
    """Return the aggregate sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(col), lit(0))


def row_sum(names: Sequence[str]) -> Column:
    """Return the row-wise sum of the columns, ignoring nulls; 0 if all are null."""
    return expr(" + ".join(f"coalesce({quoted(name)}, 0)" for name in names))


def row_mean(names: Sequence[str]) -> Column:
    """Return the row-wise mean of the columns, ignoring nulls; null if all are null."""
    non_null_count = expr(
        " + ".join(f"int({quoted(name)} IS NOT NULL)" for name in names)
    )
    return try_divide(row_sum(names), non_null_count)


def clip_lower(col: ColumnLike, bound: float) -> Column:
    """Clip values to a minimum of `bound`. Unlike `greatest`, this preserves nulls."""
    return when(as_column(col) < bound, bound).otherwise(as_column(col))


def numeric_buckets(col: ColumnLike, width: float) -> Column:
    """Round down to a multiple of `width`, returning a double."""
    value = as_column(col).cast("double")
    return value - pmod(value, lit(float(width)))


def format_quotient(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Format the quotient of two integers with a fixed number of decimal places, rounding half to even.

    The denominator must be positive. Integer arithmetic detects exact ties that floating point would miss.
    """
    scale_factor = 10**decimals
    scaled = F.abs(numerator.cast("bigint")) * scale_factor
    denominator = denominator.cast("bigint")
    truncated = call_function("div", scaled, denominator)
    rounded = truncated + (
        2 * (scaled % denominator) + truncated % 2 > denominator
    ).cast("bigint")
    return concat(
        when((numerator < 0) & (rounded > 0), "-").otherwise(""),
        call_function("div", rounded, lit(scale_factor)).cast("string"),
        lit("."),
        lpad((rounded % scale_factor).cast("string"), decimals, "0"),
    )


def deterministic_uniform(seed: int | str, *cols: ColumnLike) -> Column:
    """Hash the seed and columns to a uniform value in [0, 1) that is stable across task retries and repartitioning."""
    return shiftrightunsigned(xxhash64(lit(seed), *cols), 11) / float(2**53)
