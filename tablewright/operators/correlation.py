"""Single-pass covariance and correlation for all pairs of columns.

One SQL aggregate per pair would require thousands of expressions, exceeding Spark's codegen limits. Instead,
each Arrow batch is reduced to a few matrix products, and Spark merges the partial moments per pair.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    explode,
    inline,
    lit,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tablewright.functions.logic import (
    ColumnLike,
    as_column,
    is_true,
    alias_columns,
    quoted,
)
from tablewright.operators.joins import join_group_columns

MAX_COLUMNS = 1_000

_PARTIAL_SCHEMA = (
    "a int, b int, n double, mean_a double, mean_b double, squares_a double, squares_b double, "
    "products double, min_a double, max_a double, min_b double, max_b double"
)


def _compute_partial_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce a partition to the moments of each column pair. The last column is the row weight.

    Entry (a, b) of each matrix describes column a over the rows where both a and b are non-null.
    """
    shift, sums, mins, maxs = None, 0.0, np.inf, -np.inf
    for batch in filter(len, batches):
        matrix = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        values, weight = matrix[:, :-1], matrix[:, -1:]
        valid_mask = ~np.isnan(values)
        if shift is None:
            # Shift by the first batch's mean for numerical stability when large values have a small variance.
            shift = np.nansum(values, axis=0) / np.maximum(valid_mask.sum(axis=0), 1)
        shifted = np.where(valid_mask, values - shift, 0.0)
        masked_weights = valid_mask * weight
        sums = sums + np.stack(
            [
                valid_mask.T @ masked_weights,
                shifted.T @ masked_weights,
                (shifted**2).T @ masked_weights,
                shifted.T @ (shifted * weight),
            ]
        )
        mins = np.fmin(mins, _pairwise_extreme(np.fmin, values, valid_mask))
        maxs = np.fmax(maxs, _pairwise_extreme(np.fmax, values, valid_mask))
    if shift is None:
        return
    n, total, squares, products = sums
    offset = total / np.where(n > 0, n, 1)
    mean = shift[:, None] + offset
    squares = squares - offset * total
    products = products - offset * total.T
    a, b = (index.astype(np.int32) for index in np.triu_indices(len(shift)))
    stats = [n, mean, mean.T, squares, squares.T, products, mins, maxs, mins.T, maxs.T]
    names = [field.split()[0] for field in _PARTIAL_SCHEMA.split(", ")]
    yield pa.record_batch([a, b, *[stat[a, b] for stat in stats]], names=names)


def _pairwise_extreme(
    reducer: np.ufunc, values: np.ndarray, valid_mask: np.ndarray
) -> np.ndarray:
    column_extrema = reducer.reduce(values, axis=0)
    return np.column_stack(
        [
            (
                column_extrema
                if row_mask.all()
                else reducer.reduce(values[row_mask], axis=0, initial=np.nan)
            )
            for row_mask in valid_mask.T
        ]
    )


def compute_pairwise_moments(
    df: DataFrame, cols: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Compute moments for each pair of column indices `a <= b`, using pairwise complete rows.

    Returns the count `n`, `mean_a`, the centred sums `squares_a`, `squares_b` and `products`, and `varies`,
    which is true if neither column is constant over those rows. `weight_col` holds optional frequency weights.
    Empty input produces an empty result.
    """
    if len(cols) > MAX_COLUMNS:
        raise ValueError(
            f"Expected at most {MAX_COLUMNS} columns to correlate, got {len(cols)}."
        )
    exprs = [*map(quoted, cols), quoted(weight_col) if weight_col else "1"]
    numeric_df = df.selectExpr(
        *[f"double({expr}) AS _{i}" for i, expr in enumerate(exprs)]
    )
    partials_df = numeric_df.mapInArrow(_compute_partial_moments, _PARTIAL_SCHEMA)

    n = F.col("n")
    pair_window = Window.partitionBy("a", "b")
    means = {
        s: try_divide(
            F.sum(n * F.col(f"mean_{s}")).over(pair_window), F.sum(n).over(pair_window)
        )
        for s in "ab"
    }
    partials_df = partials_df.withColumns(
        {f"overall_{s}": mean for s, mean in means.items()}
    )
    delta_a, delta_b = (F.col(f"mean_{s}") - F.col(f"overall_{s}") for s in "ab")
    return partials_df.groupBy("a", "b").agg(
        F.sum(n).cast("bigint").alias("n"),
        F.max("overall_a").alias("mean_a"),
        F.sum(F.col("squares_a") + n * delta_a * delta_a).alias("squares_a"),
        F.sum(F.col("squares_b") + n * delta_b * delta_b).alias("squares_b"),
        F.sum(F.col("products") + n * delta_a * delta_b).alias("products"),
        ((F.min("min_a") < F.max("max_a")) & (F.min("min_b") < F.max("max_b"))).alias(
            "varies"
        ),
    )


def pearson_from_moments() -> Column:
    """Compute Pearson's r from the output of `compute_pairwise_moments`, or null if either column is constant."""
    r = try_divide("products", sqrt("squares_a") * sqrt("squares_b"))
    return when(F.col("varies"), when(r > 1, 1.0).when(r < -1, -1.0).otherwise(r))


def correlation_matrix(
    df: DataFrame,
    fields: Sequence[str] | Mapping[str, ColumnLike],
    weight_col: str | None = None,
) -> DataFrame:
    """Compute Pearson's `r` and `n_rows` for each pair `field_a < field_b`, using pairwise complete rows.

    `fields` lists column names or maps names to expressions. Mapping keys need not be valid column names.
    """
    exprs = (
        fields
        if isinstance(fields, Mapping)
        else {name: quoted(name) for name in fields}
    )
    cols = [f"_field_{i}" for i in range(len(exprs))]
    df = df.withColumns(
        {col: as_column(exprs[name]) for col, name in zip(cols, sorted(exprs))}
    )
    names = lit(sorted(exprs))
    pairs_df = df.sparkSession.range(0, len(cols) - 1, numPartitions=1).select(
        F.col("id").cast("int").alias("a"),
        explode(F.expr(f"sequence(int(id) + 1, {len(cols) - 1})")).alias("b"),
    )
    return pairs_df.join(
        compute_pairwise_moments(df, cols, weight_col), ["a", "b"], "left"
    ).select(
        names[F.col("a")].alias("field_a"),
        names[F.col("b")].alias("field_b"),
        zeroifnull("n").alias("n_rows"),
        pearson_from_moments().alias("r"),
    )


def grouped_correlations(
    df: DataFrame, pairs: Iterable[tuple[str, str]], by: Sequence[str]
) -> DataFrame:
    """Compute `correlation_matrix` per group for the given pairs, in one aggregation for any number of groups."""
    pair_structs = [
        struct(
            *alias_columns(
                {
                    "field_a": lit(a),
                    "field_b": lit(b),
                    "a": F.col(a) * 1.0,
                    "b": F.col(b) * 1.0,
                }
            )
        )
        for a, b in pairs
    ]
    both_non_null = F.col("a").isNotNull() & F.col("b").isNotNull()
    a = when(both_non_null, F.col("a"))
    b = when(both_non_null, F.col("b"))
    moments_df = (
        df.select(*by, inline(array(*pair_structs)))
        .groupBy(*by, "field_a", "field_b")
        .agg(
            count(a).alias("n_rows"),
            regr_syy(a, b).alias("squares_a"),
            regr_sxx(a, b).alias("squares_b"),
            regr_sxy(a, b).alias("products"),
            ((F.min(a) < F.max(a)) & (F.min(b) < F.max(b))).alias("varies"),
        )
    )
    return moments_df.select(
        *by, "field_a", "field_b", "n_rows", pearson_from_moments().alias("r")
    )


def is_strong_correlation(threshold: float) -> Column:
    """Return whether the absolute value of `r` exceeds the threshold, or false if `r` is null."""
    return is_true(F.abs("r") > threshold)


def summarize_correlated_fields(matrix_df: DataFrame, threshold: float) -> DataFrame:
    """Count the strongly correlated `partners` of each `field`, and flag whether it is `redundant`.

    In each strongly correlated pair, the field that sorts later is considered redundant.
    """
    fields_df = matrix_df.withColumn(
        "strong", is_strong_correlation(threshold)
    ).selectExpr(
        "strong", "stack(2, field_a, false, field_b, true) AS (field, is_later)"
    )
    return fields_df.groupBy("field").agg(
        count_if("strong").cast("int").alias("partners"),
        F.expr("bool_or(strong AND is_later)").alias("redundant"),
    )


def flag_correlated_pairs(matrix_df: DataFrame, threshold: float) -> DataFrame:
    """Flag `strong` pairs, and add each field's count of strong pairs as `partners_a` and `partners_b`."""
    pairs_df = matrix_df.withColumn("strong", is_strong_correlation(threshold))
    partner_counts_df = summarize_correlated_fields(matrix_df, threshold).drop(
        "redundant"
    )
    for side in "ab":
        pairs_df = join_group_columns(
            pairs_df,
            partner_counts_df.toDF(f"field_{side}", f"partners_{side}"),
            [f"field_{side}"],
        )
    return pairs_df


@dataclass(frozen=True)
class Moments:
    """The row count, means and population covariance matrix of a set of columns."""

    n: int
    mean: np.ndarray
    covariance: np.ndarray

    @property
    def deviation(self) -> np.ndarray:
        """Population standard deviations; exactly 0 for a constant column."""
        return np.sqrt(np.diag(self.covariance))

    @property
    def scale(self) -> np.ndarray:
        """The divisor for standardising each centred column: its standard deviation, or 1 if that is 0."""
        return np.where(self.deviation > 0, self.deviation, 1.0)

    @property
    def correlation(self) -> np.ndarray:
        """The correlation matrix; a constant column's row is all zeros."""
        return self.covariance / np.outer(self.scale, self.scale)


def collect_moments(
    df: DataFrame, cols: Sequence[str], weight_col: str | None = None
) -> Moments:
    """Collect the moments of null-free columns to the driver. The result size depends only on the column count."""
    mean = np.zeros(len(cols))
    covariance = np.zeros((len(cols), len(cols)))
    n = 0
    for pair in (
        compute_pairwise_moments(df, cols, weight_col)
        .select("a", "b", "n", "mean_a", "products", "varies")
        .collect()
    ):
        n, mean[pair.a] = pair.n, pair.mean_a
        covariance[pair.a, pair.b] = covariance[pair.b, pair.a] = (
            pair.products / n if pair.varies else 0.0
        )
    return Moments(n, mean, covariance)
