"""Ordered per-series operations: row numbering, running totals, shifts and fills.

A window function processes a whole series in one task. That is fine when the calendar bounds the series length,
such as one row per day; use `Series(keys, order)` for those. If the keys may be heavily skewed, use
`split_long_series` instead. It range-partitions the series into spans of roughly equal size; every operator here
then runs within each span and exchanges only boundary values through a small side table. The results are the same.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    count,
    desc,
    lead,
    lit,
    spark_partition_id,
    struct,
)

from tablewright.functions.logic import (
    ColumnLike,
    as_column,
    flag,
    alias_columns,
    quoted,
)
from tablewright.operators.joins import join_group_columns
from tablewright.operators.reshape import union_all
from tablewright.runtime import materialize, materialize_table, get_shuffle_partitions

SHORT_SERIES_CONF_KEY = "spark.tablewright.shortSeriesRows"
SHORT_SERIES_MAX_ROWS = 50_000
SPANS_PER_TASK = 4

_OFFSET_FUNCTIONS = {"before": "lag", "after": "lead"}


@dataclass(frozen=True)
class Series:
    """A series definition: rows are partitioned by `keys` and sorted by `order`, which must be unique per series.

    `span` names the column that identifies consecutive range partitions, if the series were split.
    """

    keys: Sequence[str]
    order: Sequence[ColumnLike]
    span: str | None = None

    @property
    def piece(self) -> list[str]:
        """The window partition columns: the keys, plus the span column if there is one."""
        return [*self.keys, self.span] if self.span else list(self.keys)

    @property
    def window(self) -> WindowSpec:
        """The window partitioned by `piece` and sorted by `order`."""
        return Window.partitionBy(*self.piece).orderBy(*self.order)

    def per(self, *keys: str) -> "Series":
        """Return a copy with additional partition keys."""
        return replace(self, keys=[*self.keys, *keys])

    def unsplit(self, df: DataFrame) -> DataFrame:
        """Drop the span column, if there is one."""
        return df.drop(self.span) if self.span else df


def split_long_series(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnLike],
    sized_by: DataFrame | None = None,
) -> tuple[DataFrame, Series]:
    """Range-partition the series into spans if the longest exceeds the average number of rows per task.

    Series of up to `spark.tablewright.shortSeriesRows` rows never trigger a split. `sized_by` is a cheaper
    DataFrame to count, with at least as many rows per key, such as the input before parsing.
    """
    spark = df.sparkSession
    row_counts = (
        (df if sized_by is None else sized_by)
        .groupBy(*keys)
        .agg(count("*").alias("_rows"))
    )
    max_rows, total_rows = row_counts.agg(F.max("_rows"), F.sum("_rows")).first()
    split_threshold = int(
        spark.conf.get(SHORT_SERIES_CONF_KEY, str(SHORT_SERIES_MAX_ROWS))
    )
    num_partitions = get_shuffle_partitions(spark)
    if not max_rows or max_rows <= max(split_threshold, total_rows / num_partitions):
        return df, Series(keys, order)
    num_spans = SPANS_PER_TASK * min(
        num_partitions, math.ceil(total_rows / split_threshold)
    )
    # Range bounds are sampled, so materialize the span IDs before anything depends on them.
    partitioned = df.repartitionByRange(num_spans, *keys, *order).withColumn(
        "_span", spark_partition_id()
    )
    return materialize(partitioned), Series(keys, order, "_span")


def with_running_total(
    df: DataFrame,
    series: Series,
    value: ColumnLike,
    output_col: str,
    total: str | None = None,
) -> DataFrame:
    """Add the cumulative sum of `value` through each row and, if `total` names a column, the series total."""
    value = coalesce(as_column(value), lit(0))
    summed = df.withColumn(
        output_col,
        F.sum(value).over(series.window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    if series.span is None:
        return (
            summed.withColumn(
                total, F.sum(value).over(series.window.rowsBetween(*full_frame))
            )
            if total
            else summed
        )
    cross_span_window = Window.partitionBy(*series.keys).orderBy(series.span)
    span_exprs = {"_offset": F.sum("_sum").over(cross_span_window) - F.col("_sum")}
    if total:
        span_exprs[total] = F.sum("_sum").over(
            cross_span_window.rowsBetween(*full_frame)
        )
    offsets = (
        df.groupBy(*series.piece)
        .agg(F.sum(value).alias("_sum"))
        .select(*series.piece, *alias_columns(span_exprs))
    )
    joined = join_group_columns(summed, materialize_table(offsets), series.piece)
    return joined.withColumn(output_col, F.col(output_col) + F.col("_offset")).drop(
        "_offset"
    )


def number_rows(
    df: DataFrame, series: Series, output_col: str, total: str | None = None
) -> DataFrame:
    """Add the 1-based row number within each series and, if `total` names a column, the series row count."""
    return with_running_total(df, series, lit(1), output_col, total)


def _with_window_neighbours(
    df: DataFrame, window: WindowSpec, cols: Sequence[str], depths: Mapping[str, int]
) -> DataFrame:
    def build_neighbour_array(col: str, side: str) -> Column:
        exprs = [
            f"{_OFFSET_FUNCTIONS[side]}({quoted(col)}, {n}) IGNORE NULLS"
            for n in range(1, depths[side] + 1)
        ]
        return array(*[F.expr(expr).over(window) for expr in exprs])

    return df.withColumns(
        {
            f"{col}_{side}": build_neighbour_array(col, side)
            for side in depths
            for col in cols
        }
    )


def with_nearest_non_null(
    df: DataFrame, series: Series, cols: Sequence[str], before: int = 0, after: int = 0
) -> DataFrame:
    """Add `<col>_before` and `<col>_after`: the nearest preceding and following non-null values of each row.

    The arrays have exactly `before` and `after` elements, nearest first, padded with nulls.
    """
    depths = {
        side: depth for side, depth in (("before", before), ("after", after)) if depth
    }
    local_neighbours = _with_window_neighbours(df, series.window, cols, depths)
    if series.span is None:
        return local_neighbours

    # Pad each span with boundary rows that hold the nearest non-null values from other spans.
    edge_exprs = {"_lends_before": lead(lit(1)), "_lends_after": F.lag(lit(1))}
    edges = local_neighbours.withColumns(
        {name: expr.over(series.window).isNull() for name, expr in edge_exprs.items()}
    )
    edges = edges.select(
        *series.piece,
        *edge_exprs,
        *cols,
        *[f"{col}_{side}" for side in depths for col in cols],
    )
    edges = materialize(edges.filter(" OR ".join(edge_exprs)))
    boundary_dfs = [
        _build_boundary_rows(edges, series, cols, side, depth)
        for side, depth in depths.items()
    ]
    window = Window.partitionBy(*series.piece).orderBy("_beyond", *series.order)
    padded = _with_window_neighbours(
        union_all(df.withColumn("_beyond", lit(0)), *boundary_dfs), window, cols, depths
    )
    return padded.filter("_beyond = 0").drop("_beyond")


def _build_boundary_rows(
    edges: DataFrame, series: Series, cols: Sequence[str], side: str, depth: int
) -> DataFrame:
    """Build `depth` rows per span with the nearest non-null values from the spans on one side; `_beyond` orders them.

    A span's edge row holds its outermost non-null values. These are exploded into one slot each, followed by a
    null slot from which a lag reads the other spans' values, skipping any number of all-null spans.
    """
    quoted_cols = list(map(quoted, cols))
    slot_exprs = [
        f"if(_slot < {depth}, get(array_compact(array({name}) || {quoted(f'{col}_{side}')}), _slot), NULL) AS {name}"
        for col, name in zip(cols, quoted_cols)
    ]
    slots = edges.filter(f"_lends_{side}").selectExpr(
        "*", f"explode(sequence(0, {depth})) AS _slot"
    )
    direction, sign = (asc, -1) if side == "before" else (desc, 1)
    cross_span_window = Window.partitionBy(*series.keys).orderBy(
        direction(series.span), desc("_slot")
    )
    neighbours = _with_window_neighbours(
        slots.selectExpr(*series.piece, "_slot", *slot_exprs),
        cross_span_window,
        cols,
        {"before": depth},
    )
    boundary_rows = neighbours.filter(F.col("_slot") == depth).selectExpr(
        "*", f"explode(sequence(1, {depth})) AS _step"
    )
    value_exprs = [
        f"{quoted(f'{col}_before')}[_step - 1] AS {name}"
        for col, name in zip(cols, quoted_cols)
    ]
    return boundary_rows.selectExpr(
        *series.piece, f"{sign} * _step AS _beyond", *value_exprs
    )


def shift(
    df: DataFrame, series: Series, cols: Mapping[str, str], rows: int
) -> DataFrame:
    """Add columns offset by `rows` rows: lead if positive, lag if negative. `cols` maps output to source columns."""
    if series.span is None or rows == 0:
        window = series.window
        return df.withColumns(
            {name: lead(source, rows).over(window) for name, source in cols.items()}
        )
    if abs(rows) == 1:
        side = "after" if rows > 0 else "before"
        neighbours = with_nearest_non_null(
            df.withColumn("_row", struct(*alias_columns(cols))),
            series,
            ["_row"],
            **{side: 1},
        )
        return neighbours.withColumns(
            {name: F.col(f"_row_{side}")[0][name] for name in cols}
        ).drop("_row", f"_row_{side}")
    numbered = materialize(number_rows(df, series, "_at"))
    shifted = numbered.select(
        *series.keys, (F.col("_at") - rows).alias("_at"), *alias_columns(cols)
    )
    return join_group_columns(numbered, shifted, [*series.keys, "_at"], "left").drop(
        "_at"
    )


def forward_fill(df: DataFrame, series: Series, cols: Sequence[str]) -> DataFrame:
    """Replace each null with the last preceding non-null value. This also fills merged spreadsheet cells."""
    neighbours = with_nearest_non_null(df, series, cols, before=1)
    return neighbours.withColumns(
        {c: coalesce(c, F.col(f"{c}_before")[0]) for c in cols}
    ).select(df.columns)


def forward_backward_fill(
    df: DataFrame, series: Series, cols: Sequence[str]
) -> DataFrame:
    """Forward-fill nulls, then backward-fill leading nulls with the first non-null value."""
    neighbours = with_nearest_non_null(df, series, cols, before=1, after=1)
    fill_exprs = {
        c: coalesce(c, F.col(f"{c}_before")[0], F.col(f"{c}_after")[0]) for c in cols
    }
    return neighbours.withColumns(fill_exprs).select(df.columns)


def with_lag_features(
    df: DataFrame, series: Series, col: str, num_lags: int, prefix: str = "window"
) -> DataFrame:
    """Add lagged values as `<prefix>_1` (oldest) to `<prefix>_<num_lags>`, and drop rows where any is null."""
    lag_cols = [f"{prefix}_{i}" for i in range(1, num_lags + 1)]
    for lag, lag_col in zip(range(num_lags, 0, -1), lag_cols):
        df = shift(df, series, {lag_col: col}, -lag)
    return df.dropna(subset=lag_cols)


def with_horizon_targets(
    df: DataFrame, series: Series, cols: Sequence[str], horizon: int
) -> DataFrame:
    """Add `<col>_target`, the value `horizon` rows ahead, as the label for a forecasting model."""
    return shift(df, series, {f"{col}_target": col for col in cols}, horizon)


def cumulative_to_delta(
    df: DataFrame,
    series: Series,
    col: str,
    output_col: str,
    rows: int = 1,
    at_start: Column | None = None,
) -> DataFrame:
    """Add the change in a running total over `rows` rows. `at_start` replaces null deltas, as at the series start."""
    delta = F.col(col) - F.col(output_col)
    lagged = shift(df, series, {output_col: col}, -rows)
    return lagged.withColumn(
        output_col, delta if at_start is None else coalesce(delta, at_start)
    )


def flag_steps(
    df: DataFrame, series: Series, col: str, output_col: str, threshold: float = 0.0
) -> DataFrame:
    """Add a 0/1 flag for whether the value increased by more than `threshold` since the previous row."""
    return cumulative_to_delta(df, series, col, output_col).withColumn(
        output_col, flag(F.col(output_col) > threshold)
    )
