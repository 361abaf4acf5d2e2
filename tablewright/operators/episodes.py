"""Run detection, sliding windows and threshold crossings for sensor time series.

A run's `keys` include its calendar day, so each window partition holds at most one day of one sensor's data.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    collect_list,
    count_if,
    explode,
    expr,
    flatten,
    get,
    lag,
    lit,
    max_by,
    min_by,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType

from tablewright.functions.dates import add_minutes, elapsed_time
from tablewright.functions.logic import is_true, alias_columns
from tablewright.operators.series import Series, number_rows


def extract_first_run(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    condition: Column,
    gap_minutes: int,
    lead_in: bool = False,
) -> DataFrame:
    """Return each key's rows that match `condition`, up to the first gap between them longer than `gap_minutes`.

    With `lead_in`, also include the row exactly `gap_minutes` before the first matching row.
    """
    window = Window.partitionBy(*keys).orderBy(ts)
    flagged_df = df.withColumn("_counts", is_true(condition))
    if lead_in:
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        run_start = F.min(when(F.col("_counts"), F.col(ts))).over(unbounded_window)
        flagged_df = flagged_df.withColumn(
            "_counts", F.col("_counts") | (add_minutes(ts, gap_minutes) == run_start)
        )
    flagged_df = flagged_df.filter("_counts").withColumn(
        "_gap", elapsed_time(lag(ts).over(window), ts, "minute")
    )
    flagged_df = flagged_df.withColumn(
        "_breaks", count_if(F.col("_gap") > gap_minutes).over(window)
    )
    return flagged_df.filter(F.col("_breaks") == 0).select(df.columns)


def summarize_episodes(
    runs_df: DataFrame,
    keys: Sequence[str],
    ts: str,
    first: Mapping[str, str],
    last: Mapping[str, str],
    **aggregates: Column,
) -> DataFrame:
    """Return one row per run with its first and last values (including nulls) and the given aggregates.

    `first` and `last` map output names to source columns.
    """
    return runs_df.groupBy(*keys).agg(
        *[min_by(source, ts).alias(name) for name, source in first.items()],
        *[max_by(source, ts).alias(name) for name, source in last.items()],
        *alias_columns(aggregates),
    )


def build_horizon_pairs(
    runs_df: DataFrame,
    keys: Sequence[str],
    ts: str,
    value_col: str,
    effort_col: str,
    max_horizon: int | None = None,
) -> DataFrame:
    """Pair each row with all later rows in its run, or with the next `max_horizon` rows.

    Adds `horizon` (the row offset), `reached` (the later row's `value_col`) and `spent` (the sum of `effort_col`
    after the starting row, up to and including the later row).
    """
    step = struct(
        F.col(value_col).alias("value"),
        coalesce(F.col(effort_col), lit(0.0)).alias("effort"),
    )
    frame_end = Window.unboundedFollowing if max_horizon is None else max_horizon
    future_steps = collect_list(step).over(
        Window.partitionBy(*keys).orderBy(ts).rowsBetween(1, frame_end)
    )
    pairs_df = runs_df.withColumn("_ahead", future_steps).select(
        "*", posexplode("_ahead.value").alias("_at", "reached")
    )
    horizon = F.col("_at") + 1
    cumulative_effort = aggregate(
        F.slice("_ahead.effort", 1, horizon), lit(0.0), lambda acc, x: acc + x
    )
    return pairs_df.select(
        *runs_df.columns,
        horizon.alias("horizon"),
        "reached",
        cumulative_effort.alias("spent"),
    )


def build_sliding_windows(
    df: DataFrame,
    series: Series,
    col: str,
    look_back: int,
    horizon: int,
    stride: int = 1,
) -> DataFrame:
    """Build sliding-window samples with `look_back` rows of `inputs` followed by `horizon` rows of `targets`.

    A sample starts every `stride` rows, and incomplete samples are dropped. `input_start`, `target_start` and
    `target_end` hold the ordering column's values at those positions. Array values are flattened.
    Each row is replicated to the samples that contain it, so no group is larger than one sample.
    """
    if min(look_back, horizon, stride) < 1:
        raise ValueError("Look-back, horizon and stride must be positive.")
    window_size = look_back + horizon
    first_sample = expr(f"greatest(_at - {window_size} + {stride - 1}, 0) div {stride}")
    last_sample = expr(f"(_at - 1) div {stride}")
    row_struct = struct(
        "_at", F.col(series.order[0]).alias("order"), F.col(col).alias("value")
    )
    samples_df = (
        number_rows(df, series, "_at")
        .withColumn(
            "_sample",
            explode(
                when(first_sample <= last_sample, sequence(first_sample, last_sample))
            ),
        )
        .groupBy(*series.keys, "_sample")
        .agg(sort_array(collect_list(row_struct)).alias("_rows"))
        .filter(size("_rows") == window_size)
    )
    slices = {
        "inputs": F.slice("_rows.value", 1, look_back),
        "targets": F.slice("_rows.value", look_back + 1, horizon),
    }
    if isinstance(df.schema[col].dataType, ArrayType):
        slices = {name: flatten(values) for name, values in slices.items()}
    offsets = {
        "input_start": 0,
        "target_start": look_back,
        "target_end": window_size - 1,
    }
    return samples_df.select(
        *series.keys,
        *[get("_rows.order", offset).alias(name) for name, offset in offsets.items()],
        *alias_columns(slices),
    )


def explode_horizon(
    df: DataFrame,
    start_col: str,
    values_col: str,
    step_minutes: int,
    output_col: str = "value",
) -> DataFrame:
    """Explode an array of evenly spaced values into rows with a zero-based `step`, the value and its timestamp `ts`."""
    exploded_df = df.select("*", posexplode(values_col).alias("step", output_col)).drop(
        values_col
    )
    return exploded_df.withColumn(
        "ts", add_minutes(start_col, F.col("step") * step_minutes)
    )


def crossing_time(curve: Column, threshold: Column, steepness: float = 0.95) -> Column:
    """Estimate when a strictly increasing curve, an ordered array of `(time, value)` points, reaches `threshold`.

    Within the curve's range, the time is linearly interpolated. Below the range it is extrapolated from the
    first two steep points, and above it from the last two. A point is steep if the previous value is at most
    `steepness` times its own. Returns null if there are not enough points.
    """
    steep_points = F.filter(
        curve,
        lambda point, i: get(curve, i - 1)["value"]
        <= steepness * point["value"] + 1e-9,
    )
    lower = try_element_at(
        F.filter(curve, lambda point: point["value"] <= threshold), lit(-1)
    )
    upper = get(F.filter(curve, lambda point: point["value"] >= threshold), 0)

    def interpolate(a: Column, b: Column) -> Column:
        return a["time"] + try_divide(
            (threshold - a["value"]) * (b["time"] - a["time"]), b["value"] - a["value"]
        )

    return (
        when(lower["value"] == threshold, lower["time"])
        .when(lower.isNull(), interpolate(get(steep_points, 0), get(steep_points, 1)))
        .when(
            upper.isNull(),
            interpolate(
                try_element_at(steep_points, lit(-2)),
                try_element_at(steep_points, lit(-1)),
            ),
        )
        .otherwise(interpolate(lower, upper))
    )
