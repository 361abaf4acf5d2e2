"""Calendar operations on time series: resampling, missing dates, holidays, intervals and seasonality.

Each series has one row per day or month, so its length is bounded by the date range regardless of input size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    date_add,
    date_sub,
    explode,
    floor,
    lag,
    lead,
    lit,
    row_number,
    when,
)

from tablewright.functions.dates import elapsed_time, period_start, period_range
from tablewright.functions.logic import alias_columns
from tablewright.operators.joins import (
    join_group_columns,
    flag_key_membership,
    semi_join,
)
from tablewright.runtime import repartition_for_fan_out


def resample(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    freq: str,
    period: str = "period_start",
    **aggregates: Column
) -> DataFrame:
    """Aggregate rows by key and day (`D`) or month (`M`). `period` names the output column for the start date."""
    return df.groupBy(*keys, period_start(ts, freq).alias(period)).agg(
        *alias_columns(aggregates)
    )


def complete_calendar(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    freq: str = "D",
    range_by: Sequence[str] | None = None,
) -> DataFrame:
    """Add a null-filled row for each period missing from a series between the first and last date.

    The date range is computed per series by default, or across all series that share the `range_by` keys;
    `()` uses the whole table. `df` must have at most one row per key and period.
    """
    bounds_df = df.groupBy(*keys).agg(
        F.min(date_col).alias("_first"), F.max(date_col).alias("_last")
    )
    if range_by is not None:
        group_bounds_df = bounds_df.groupBy(*range_by).agg(
            F.min("_first").alias("_first"), F.max("_last").alias("_last")
        )
        bounds_df = join_group_columns(
            bounds_df.select(*keys), group_bounds_df, range_by
        )
    periods = explode(period_range(F.col("_first"), F.col("_last"), freq))
    date_spine_df = repartition_for_fan_out(bounds_df).select(
        *keys, periods.alias(date_col)
    )
    return join_group_columns(date_spine_df, df, [*keys, date_col], "left")


def find_missing_dates(
    df: DataFrame, keys: Sequence[str], date_col: str, output_col: str = "missing_date"
) -> DataFrame:
    """Return the dates missing between each key's first and last date."""
    dates_df = df.filter(F.col(date_col).isNotNull()).select(*keys, date_col).distinct()
    gaps_df = dates_df.withColumn(
        "_next", lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    )
    return gaps_df.select(
        *keys,
        explode(period_range(date_add(date_col, 1), date_sub("_next", 1))).alias(
            output_col
        )
    )


def flag_holidays(
    df: DataFrame, date_col: str, holidays_df: DataFrame, output_col: str = "is_holiday"
) -> DataFrame:
    """Add a boolean column indicating whether the date matches a `holiday_date` in `holidays_df`."""
    return flag_key_membership(
        df,
        holidays_df.select(F.col("holiday_date").alias(date_col)),
        [date_col],
        output_col,
    )


def flag_in_intervals(
    df: DataFrame,
    date_col: str,
    intervals_df: DataFrame,
    start_col: str,
    end_col: str,
    output_col: str,
) -> DataFrame:
    """Add a 0/1 column indicating whether the date falls in any closed interval.

    Intervals are exploded into dates, which turns a range join into an equi-join. Overlapping intervals do not
    duplicate rows, and an interval with a null end matches no dates.
    """
    dates_df = intervals_df.select(
        explode(period_range(F.col(start_col), F.col(end_col))).alias(date_col)
    )
    return flag_key_membership(df, dates_df, [date_col], output_col).withColumn(
        output_col, F.col(output_col).cast("int")
    )


def match_time_bucket(
    readings_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    ts: str,
    unit: str = "minute",
) -> DataFrame:
    """Return the readings that fall in the same second, minute, hour or day as an event with the same keys."""
    bucket = floor(elapsed_time(lit("1970-01-01"), ts, unit))
    readings_df, events_df = (
        df.withColumn("_bucket", bucket) for df in (readings_df, events_df)
    )
    return semi_join(readings_df, events_df, [*keys, "_bucket"]).drop("_bucket")


def seasonal_decompose(
    df: DataFrame, keys: Sequence[str], order_col: str, col: str, period: int
) -> DataFrame:
    """Decompose gap-free series into additive `trend`, `seasonal` and `residual` components.

    The trend is a centred moving average over one period, with half weight at both ends if the period is
    even; it is null near the edges. The seasonal component sums to zero over a period. Series with fewer than
    two periods of non-null values are dropped.
    """
    window = Window.partitionBy(*keys).orderBy(order_col)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    series_df = df.withColumns(
        {
            "_at": row_number().over(window) - 1,
            "_known": count(col).over(unbounded_window),
            "_sum": F.sum(col).over(window),
        }
    ).filter(F.col("_known") >= 2 * period)

    # Differencing a cumulative sum costs the same for any period, whereas a sliding frame is recomputed per row.
    half_period = period // 2
    first_value = lag(col, half_period).over(window)
    last_value = lead(col, half_period).over(window)
    rolling_sum = (
        lead("_sum", half_period).over(window)
        - lag("_sum", half_period).over(window)
        + first_value
    )
    trend = (
        rolling_sum if period % 2 else rolling_sum - (first_value + last_value) / 2
    ) / period
    series_df = series_df.withColumns({"trend": trend, "_phase": F.col("_at") % period})

    detrended = F.col(col) - F.col("trend")
    series_df = series_df.withColumn(
        "_effect", avg(detrended).over(Window.partitionBy(*keys, "_phase"))
    )
    mean_effect = avg(when(F.col("_at") < period, F.col("_effect"))).over(
        Window.partitionBy(*keys)
    )
    series_df = series_df.withColumn("seasonal", F.col("_effect") - mean_effect)
    return series_df.select(
        *df.columns,
        "trend",
        "seasonal",
        (detrended - F.col("seasonal")).alias("residual")
    )
