"""Fault detection and missing-value imputation for time series."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    count,
    datediff,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from tablewright.functions.logic import is_true, mask_values, quoted
from tablewright.operators.series import (
    Series,
    with_nearest_non_null,
    number_rows,
    shift,
)


def interpolate(
    df: DataFrame, series: Series, degrees: Mapping[str, int], gap_lengths: bool = False
) -> DataFrame:
    """Fill nulls by local polynomial interpolation, with a degree per column. Distances are measured in rows.

    The polynomial passes through the `degree + 1` nearest non-null values, half on each side, with any extra point
    taken before the gap. If a point is missing the value stays null, except that degree 1 forward-fills trailing
    nulls. Filled values are never used as support points. `gap_lengths` adds `<col>_gap_rows`: for each originally
    null value, the number of consecutive nulls in its gap.
    """
    point_cols = {col: f"_point_{i}" for i, col in enumerate(degrees)}
    points_df = number_rows(
        df, series, "_x", "_length" if gap_lengths else None
    ).withColumns(
        {
            point: F.expr(
                f"if({quoted(col)} IS NULL, NULL, named_struct('x', double(_x), 'y', {quoted(col)}))"
            )
            for col, point in point_cols.items()
        }
    )
    points_df = with_nearest_non_null(
        points_df,
        series,
        list(point_cols.values()),
        *_neighbour_counts(max(degrees.values())),
    )

    select_exprs = {name: quoted(name) for name in df.columns}
    for col, point in point_cols.items():
        n_before, n_after = _neighbour_counts(degrees[col])
        support = [f"{point}_before[{i}]" for i in range(n_before)] + [
            f"{point}_after[{i}]" for i in range(n_after)
        ]
        forward_fill = f"{support[0]}.y" if degrees[col] == 1 else "NULL"
        select_exprs[col] = (
            f"coalesce({quoted(col)}, {_lagrange_sql(support)}, {forward_fill})"
        )
        if gap_lengths:
            gap_length = f"coalesce({point}_after[0].x, _length + 1) - coalesce({point}_before[0].x, 0) - 1"
            select_exprs[f"{col}_gap_rows"] = (
                f"if({quoted(col)} IS NULL, bigint({gap_length}), NULL)"
            )
    return points_df.selectExpr(
        *[f"{expr} AS {quoted(name)}" for name, expr in select_exprs.items()]
    )


def _neighbour_counts(degree: int) -> tuple[int, int]:
    if degree < 1:
        raise ValueError(f"The degree must be at least 1, not {degree}.")
    return degree // 2 + 1, (degree + 1) // 2


def _lagrange_sql(points: Sequence[str]) -> str:
    """Build SQL for Lagrange interpolation at `_x`, relative to the first point so that constant values stay exact."""
    base = f"{points[0]}.y"
    terms = []
    for point in points[1:]:
        others = [other for other in points if other != point]
        numerator = " * ".join(f"(_x - {other}.x)" for other in others)
        denominator = " * ".join(f"({point}.x - {other}.x)" for other in others)
        terms.append(f"({point}.y - {base}) * ({numerator}) / ({denominator})")
    return " + ".join([base, *terms])


def mask_faults(
    df: DataFrame,
    series: Series,
    threshold: float,
    spikes: Sequence[str] = (),
    dropouts: Sequence[str] = (),
) -> DataFrame:
    """Set faulty readings to null and flag them in `<col>_faulty`.

    A spike exceeds the previous raw value by more than `threshold`. A dropout is a zero that differs from the
    previous raw value by more than `threshold`, so only the first of consecutive zeros is detected.
    """
    lag_cols = {f"_previous_{col}": col for col in (*spikes, *dropouts)}
    deltas = {col: F.col(col) - F.col(lag_col) for lag_col, col in lag_cols.items()}
    faults = {col: deltas[col] > threshold for col in spikes}
    for col in dropouts:
        faults[col] = faults.get(col, lit(False)) | (
            (F.col(col) == 0) & (F.abs(deltas[col]) > threshold)
        )
    flagged_df = shift(df, series, lag_cols, -1).withColumns(
        {f"{c}_faulty": is_true(fault) for c, fault in faults.items()}
    )
    return flagged_df.withColumns(
        {c: mask_values(c, F.col(f"{c}_faulty")) for c in faults}
    ).drop(*lag_cols)


def repair_readings(
    df: DataFrame,
    series: Series,
    threshold: float,
    spikes: Sequence[str] = (),
    dropouts: Sequence[str] = (),
) -> DataFrame:
    """Mask faults, then interpolate nulls: linearly in the `spikes` columns and quadratically in `dropouts`."""
    degrees = dict.fromkeys(spikes, 1) | dict.fromkeys(dropouts, 2)
    return interpolate(
        mask_faults(df, series, threshold, spikes, dropouts), series, degrees
    )


def impute_nearest(
    df: DataFrame, keys: Sequence[str], date_col: str, col: str, k: int
) -> DataFrame:
    """Impute nulls in daily series by inverse distance weighting of the `k` nearest observed days.

    Returns the rows where `col` is null, with `n_neighbours` and `nearest_fill`. Ties in distance resolve to
    the earlier day.
    """
    window = Window.partitionBy(*keys)
    observation = when(
        F.col(col).isNotNull(),
        struct(F.col(date_col).alias("day"), F.col(col).alias("value")),
    )
    # Ordering by the running non-null count lets all rows in a gap share one frame of k observations on each side.
    neighbours = collect_list(observation).over(
        window.orderBy("_known").rangeBetween(1 - k, k)
    )
    gaps_df = df.withColumn(
        "_known", count(col).over(window.orderBy(date_col))
    ).withColumn("_near", neighbours)
    with_distances = transform(
        "_near",
        lambda p: struct(
            F.abs(datediff(p.day, date_col)).alias("days"),
            p.day,
            p.value.alias("value"),
        ),
    )
    gaps_df = gaps_df.filter(F.col(col).isNull()).withColumn(
        "_near", F.slice(sort_array(with_distances), 1, k)
    )
    weighted_sum = aggregate("_near", lit(0.0), lambda acc, p: acc + p.value / p.days)
    total_weight = aggregate("_near", lit(0.0), lambda acc, p: acc + 1 / p.days)
    return gaps_df.select(
        *df.columns,
        size("_near").alias("n_neighbours"),
        try_divide(weighted_sum, total_weight).alias("nearest_fill"),
    )
