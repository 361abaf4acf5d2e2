"""Baseline forecasts and accuracy metrics (Hyndman and Athanasopoulos, Forecasting: Principles and Practice).

Each time series is identified by `keys`, has one row per `date` period, and stores its value in `demand`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lead,
    least,
    lit,
    max_by,
    percentile,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
    weekday,
    when,
)

from tablewright.functions.dates import add_periods
from tablewright.models.regression_metrics import error_aggregates
from tablewright.operators.joins import join_group_columns
from tablewright.operators.reshape import unpivot_by_entity
from tablewright.operators.series import Series, cumulative_to_delta

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
METRICS = ("wape", "rmse", "mase", "mape")


def with_horizons(
    df: DataFrame, last_date: str, horizon: int, freq: str = "D"
) -> DataFrame:
    """Explode each series into steps 1 to `horizon`, each with a `forecast_date` that many periods after `last_date`."""
    steps = df.withColumn("horizon", explode(sequence(lit(1), lit(horizon), lit(1))))
    return steps.withColumn(
        "forecast_date", add_periods(last_date, col("horizon"), freq)
    )


def forecast_quantiles(
    history: DataFrame,
    keys: Sequence[str],
    date: str,
    horizon: int,
    period: int,
    freq: str = "D",
) -> DataFrame:
    """Compute seasonal naive `p10`, `p50` and `p90` forecasts for gap-free series longer than one season.

    The median repeats the last season. The prediction interval comes from the 10th and 90th percentiles of past
    seasonal differences, and widens with the square root of the number of seasons ahead.
    """
    series = Series(keys, [date])
    seasonal_diffs = cumulative_to_delta(
        history, series, "demand", "_change", rows=period
    )
    in_last_season = lead(date, period).over(series.window).isNull()
    series_stats = (
        seasonal_diffs.withColumn(
            "_recent", when(in_last_season, struct(date, "demand"))
        )
        .groupBy(*keys)
        .agg(
            F.max(date).alias("_last"),
            sort_array(collect_list("_recent"))["demand"].alias("_season"),
            percentile("_change", [QUANTILES["p10"], QUANTILES["p90"]]).alias("_band"),
        )
        .filter("_band IS NOT NULL")
    )
    median = col("_season")[(col("horizon") - 1) % period]
    interval_scale = sqrt(ceil(col("horizon") / period))
    return with_horizons(series_stats, "_last", horizon, freq).select(
        *keys,
        "forecast_date",
        "horizon",
        (median + least(col("_band")[0], lit(0.0)) * interval_scale).alias("p10"),
        median.alias("p50"),
        (median + greatest(col("_band")[1], lit(0.0)) * interval_scale).alias("p90"),
    )


def benchmark_forecasts(
    history: DataFrame, future: DataFrame, keys: Sequence[str], date: str
) -> DataFrame:
    """Return each row of `future` with a `forecast` per baseline `method`, dropping null forecasts.

    `last` is the latest observed value, `weekday` the latest on the same weekday, and `mean` the historical mean.
    """
    latest_by_weekday = [
        max_by("demand", when(weekday(date) == day, col(date))) for day in range(7)
    ]
    series_stats = (
        history.filter("demand IS NOT NULL")
        .groupBy(*keys)
        .agg(
            max_by("demand", date).alias("_last"),
            array(*latest_by_weekday).alias("_weekdays"),
            avg("demand").alias("_mean"),
        )
    )
    methods = {
        "last": col("_last"),
        "weekday": col("_weekdays")[weekday(date)],
        "mean": col("_mean"),
    }
    forecasts = {method: {"forecast": value} for method, value in methods.items()}
    candidates = unpivot_by_entity(
        join_group_columns(future, series_stats, keys),
        "method",
        forecasts,
        future.columns,
    )
    return candidates.filter("forecast IS NOT NULL")


def compute_naive_errors(
    history: DataFrame, keys: Sequence[str], date: str
) -> DataFrame:
    """Compute `naive_error` per series: the mean absolute difference between consecutive non-null values."""
    diffs = cumulative_to_delta(
        history.filter("demand IS NOT NULL"), Series(keys, [date]), "demand", "_step"
    )
    return diffs.groupBy(*keys).agg(avg(F.abs("_step")).alias("naive_error"))


def _aggregate_errors(
    scored: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    errors = error_aggregates("demand", "forecast")
    return (
        scored.dropna(subset=["demand", "forecast"])
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n_days"),
            *extra_aggs,
            *[errors[name].alias(name) for name in ("wape", "rmse", "mae", "mape")],
        )
    )


def series_accuracy(
    scored: DataFrame,
    naive_errors: DataFrame,
    keys: Sequence[str],
    date: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return `n_days`, date-ordered `actuals` and `forecasts`, `naive_error` and `METRICS` per series and `by` group.

    `scored` holds any model's `forecast` alongside `demand`. MASE is the mean absolute error divided by `naive_error`.
    """
    points = sort_array(collect_list(struct(date, "demand", "forecast")))
    accuracy = _aggregate_errors(
        scored,
        [*keys, *by],
        points["demand"].alias("actuals"),
        points["forecast"].alias("forecasts"),
    )
    accuracy = join_group_columns(accuracy, naive_errors, keys, "left").withColumn(
        "mase", try_divide("mae", "naive_error")
    )
    return accuracy.select(
        *keys, *by, "n_days", "actuals", "forecasts", "naive_error", *METRICS
    )


def pooled_accuracy(
    scored: DataFrame, series_metrics: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute `n_days` and `METRICS` pooled across all series. MASE is averaged over `series_metrics`."""
    mean_mase = series_metrics.groupBy(*by).agg(avg("mase").alias("mase"))
    return (
        _aggregate_errors(scored, by)
        .join(mean_mase, list(by))
        .select(*by, "n_days", *METRICS)
    )


def forecast_accuracy(
    scored: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    date: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return `n_days` and `METRICS` from `series_accuracy`, using naive errors computed from `history`."""
    accuracy = series_accuracy(
        scored, compute_naive_errors(history, keys, date), keys, date, by
    )
    return accuracy.select(*keys, *by, "n_days", *METRICS)


def rank_forecasters(
    accuracy: DataFrame, keys: Sequence[str], model_cols: Sequence[str]
) -> DataFrame:
    """Add each model's `rank` within its series, by RMSE then MAPE (to six decimals), breaking ties by `model_cols`."""
    order = [F.round(metric, 6).asc_nulls_last() for metric in ("rmse", "mape")]
    return accuracy.withColumn(
        "rank",
        row_number().over(Window.partitionBy(*keys).orderBy(*order, *model_cols)),
    )
