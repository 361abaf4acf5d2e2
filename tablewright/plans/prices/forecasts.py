"""Price forecasts and backtests for model selection."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from tablewright.models.baselines import (
    METRICS,
    QUANTILES,
    benchmark_forecasts,
    forecast_accuracy,
    forecast_quantiles,
    compute_naive_errors,
    pooled_accuracy,
    rank_forecasters,
    series_accuracy,
)
from tablewright.models.pooled_forecaster import (
    PooledForecaster,
    fit_pooled_forecaster,
    normalize_history,
)
from tablewright.operators.reshape import union_all
from tablewright.operators.splits import TEST_FILTER, TRAIN_FILTER
from tablewright.plans.prices.series import SERIES_KEYS, load_series
from tablewright.runtime import materialize, resolve_output_dir
from tablewright.sources.files import read_csv
from tablewright.sources.sinks import write_csv, write_table
from tablewright.sources.tables import get_lookup_table, read_table
from tablewright.sources.versions import new_version, publishing, version_path

HORIZON_DAYS = 500
DAYS_PER_WEEK = 7

_FORECAST_DAY_KEYS = [*SERIES_KEYS, "forecast_date"]
_EXPORT_SCHEMA = "board_id bigint, grade string, forecast_date date, horizon int, p10 double, p50 double, p90 double"


def build_baseline_forecast(
    series: DataFrame, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Build a seasonal naive quantile forecast that repeats the last training week of each gap-filled series."""
    return forecast_quantiles(
        series.filter(TRAIN_FILTER), SERIES_KEYS, "trade_date", horizon, DAYS_PER_WEEK
    )


def export_forecast(
    forecast: DataFrame, export_dir: str, version: str | None = None
) -> None:
    """Export quantile forecasts to a versioned directory as CSV with a header."""
    with publishing(forecast.sparkSession, export_dir, version) as version_dir:
        write_csv(
            forecast.select(*SERIES_KEYS, "forecast_date", "horizon", *QUANTILES),
            version_dir,
        )


def read_forecast(spark: SparkSession, export_dir: str, version: str) -> DataFrame:
    """Read the CSV part files of one exported version, ignoring any other files in the directory."""
    return read_csv(
        spark,
        version_path(export_dir, version),
        _EXPORT_SCHEMA,
        pathGlobFilter="part-*.csv",
    )


def _train_and_forecast(
    series: DataFrame, data_dir: str, output_dir: str, horizon: int, version: str
) -> DataFrame:
    """Fit and publish a forecaster on the training split, then reload it and export its quantile forecasts."""
    spark = series.sparkSession
    holidays = get_lookup_table(read_table(spark, data_dir, "lookups"), "holiday")
    history = normalize_history(
        series.filter(TRAIN_FILTER), SERIES_KEYS, "trade_date", holidays
    )
    with publishing(spark, f"{output_dir}/price_model", version) as model_dir:
        fit_pooled_forecaster(history, SERIES_KEYS, horizon).save(spark, model_dir)
    forecast = materialize(
        PooledForecaster.load(spark, model_dir).forecast(
            history, SERIES_KEYS, holidays, horizon
        )
    )
    export_forecast(forecast, f"{output_dir}/price_global", version)
    return forecast


def _get_test_actuals(series: DataFrame) -> DataFrame:
    return series.filter(f"{TEST_FILTER} AND NOT imputed").selectExpr(
        *SERIES_KEYS, "trade_date AS forecast_date", "demand"
    )


def price_baseline_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizon: int = HORIZON_DAYS,
    version: str | None = None,
) -> DataFrame:
    """Forecast and export p10, p50 and p90 prices for every board and grade with a weekly seasonal baseline."""
    forecast = materialize(
        build_baseline_forecast(load_series(spark, data_dir), horizon)
    )
    export_forecast(
        forecast, f"{resolve_output_dir(spark, out_dir)}/price_baseline", version
    )
    return forecast


def price_global_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizon: int = HORIZON_DAYS,
    version: str | None = None,
) -> DataFrame:
    """Fit one holiday-aware forecaster on the training split of all series, publish it and export its quantiles.

    Returns the quantiles with an `actual` column, populated for test days that have an observed price.
    """
    series = materialize(load_series(spark, data_dir))
    forecast = _train_and_forecast(
        series,
        data_dir,
        resolve_output_dir(spark, out_dir),
        horizon,
        version or new_version(),
    )
    actuals = _get_test_actuals(series).withColumnRenamed("demand", "actual")
    return forecast.join(actuals, _FORECAST_DAY_KEYS, "left").select(
        *_FORECAST_DAY_KEYS, "horizon", "actual", *QUANTILES
    )


def compare_forecasts(
    forecasts: Mapping[str, DataFrame], series: DataFrame
) -> DataFrame:
    """Evaluate each model's `p50` forecast against the non-imputed test prices and rank the models.

    Returns one row per model and series, plus one row per model with null keys for metrics pooled over all series.
    """
    medians = [
        df.select(
            *_FORECAST_DAY_KEYS,
            lit(model_name).alias("model"),
            col("p50").alias("forecast"),
        )
        for model_name, df in forecasts.items()
    ]
    scored = materialize(
        union_all(*medians).join(_get_test_actuals(series), _FORECAST_DAY_KEYS)
    )
    naive_errors = compute_naive_errors(
        series.filter(TRAIN_FILTER), SERIES_KEYS, "trade_date"
    )
    series_metrics = materialize(
        series_accuracy(scored, naive_errors, SERIES_KEYS, "forecast_date", ["model"])
    )
    ranked = rank_forecasters(
        union_all(series_metrics, pooled_accuracy(scored, series_metrics, ["model"])),
        SERIES_KEYS,
        ["model"],
    )
    return ranked.select(
        "model", *SERIES_KEYS, "n_days", "actuals", "forecasts", *METRICS, "rank"
    )


def price_forecast_accuracy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Backtest the pooled forecaster against the seasonal baseline and export the metrics."""
    output_dir = resolve_output_dir(spark, out_dir)
    series = materialize(load_series(spark, data_dir))
    forecasts = {
        "learned": _train_and_forecast(
            series, data_dir, output_dir, horizon, new_version()
        ),
        "baseline": build_baseline_forecast(series, horizon),
    }
    accuracy = materialize(compare_forecasts(forecasts, series))
    write_csv(accuracy.drop("actuals", "forecasts"), f"{output_dir}/price_accuracy")
    return accuracy


def price_forecaster_selection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backtest three baseline methods on `filled` and `raw` history and write their ranking per series."""
    series = materialize(load_series(spark, data_dir))
    variants = series.withColumn("preparation", explode(lit(["filled", "raw"])))
    history = variants.filter(
        f"{TRAIN_FILTER} AND (preparation = 'filled' OR NOT imputed)"
    )
    keys = [*SERIES_KEYS, "preparation"]
    scored = benchmark_forecasts(
        history, variants.filter(f"{TEST_FILTER} AND NOT imputed"), keys, "trade_date"
    )
    accuracy = forecast_accuracy(scored, history, keys, "trade_date", by=["method"])
    ranking = rank_forecasters(accuracy, SERIES_KEYS, ["preparation", "method"])
    return write_table(
        ranking, f"{resolve_output_dir(spark, out_dir)}/price_forecaster_metrics"
    )
