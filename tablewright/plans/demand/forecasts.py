"""Quantile forecasts of product demand and monthly roll-ups of forecast exports."""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    lead,
    lit,
    try_divide,
    upper,
    when,
    zeroifnull,
)

from tablewright.functions.dates import (
    ISO_DATE_PREFIX_PATTERN,
    parse_dates,
    period_index,
)
from tablewright.functions.numbers import clip_lower
from tablewright.models.baselines import QUANTILES, pooled_accuracy, series_accuracy
from tablewright.models.demand_forecaster import (
    DemandForecaster,
    fit_demand_forecaster,
    fit_traffic,
)
from tablewright.operators.calendars import resample
from tablewright.operators.reshape import union_all
from tablewright.plans.demand.series import (
    FORECAST_START,
    FREQUENCIES,
    aggregate_daily_demand,
    build_demand_series,
    read_order_exports,
)
from tablewright.runtime import map_concurrently, materialize, resolve_output_dir
from tablewright.sources.files import read_csv
from tablewright.sources.sinks import write_csv, write_table
from tablewright.sources.tables import get_lookup_table, read_table
from tablewright.sources.versions import publishing

HORIZONS = {"D": 30, "M": 48}
ORDERS_END = dt.date(2022, 7, 1)
EXPORT_SCHEMA = "item_id string, date string, p10 double, p50 double, p90 double"


def _forecast_series(
    series_by_freq: Mapping[str, DataFrame],
    holidays: DataFrame,
    output_dir: str,
    forecast_start: dt.date,
    orders_end: dt.date,
) -> DataFrame:
    """Fit and publish one model per frequency, then reload it and export its quantile forecasts."""
    if forecast_start.day != 1:
        raise ValueError(
            f"The forecast must start on the first day of a month, not on {forecast_start}."
        )
    spark = holidays.sparkSession
    is_history = col("period_start") < forecast_start
    traffic = fit_traffic(
        series_by_freq["D"].filter(is_history), holidays, forecast_start
    )

    def fit_and_forecast(freq: str) -> DataFrame:
        history = series_by_freq[freq].filter(is_history)
        with publishing(
            spark, f"{output_dir}/demand_models/{FREQUENCIES[freq]}"
        ) as version_dir:
            fit_demand_forecaster(
                history, holidays, traffic, freq, forecast_start, HORIZONS[freq]
            ).save(spark, version_dir)
        quantiles = materialize(
            DemandForecaster.load(spark, version_dir).forecast(
                history, holidays, HORIZONS[freq]
            )
        )
        write_csv(
            quantiles.withColumnRenamed("period_start", "date"),
            f"{output_dir}/demand_forecast/{FREQUENCIES[freq]}",
        )
        # Most periods fall after the last orders and have no actuals, so skip the join for them to avoid shuffling them.
        has_actuals = col("period_start") < orders_end
        with_actuals = quantiles.filter(has_actuals).join(
            series_by_freq[freq].filter(~is_history),
            ["item_id", "period_start"],
            "left",
        )
        forecast = union_all(
            with_actuals.withColumn("actual", zeroifnull("demand")),
            quantiles.filter(~has_actuals),
        )
        return forecast.select(
            lit(freq).alias("freq"), "item_id", "period_start", "actual", *QUANTILES
        )

    return union_all(*map_concurrently(spark, fit_and_forecast, FREQUENCIES))


def _load(spark: SparkSession, data_dir: str) -> tuple[dict[str, DataFrame], DataFrame]:
    return build_demand_series(read_order_exports(spark, data_dir)), get_lookup_table(
        read_table(spark, data_dir, "lookups"), "holiday"
    )


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    forecast_start: dt.date = FORECAST_START,
    orders_end: dt.date = ORDERS_END,
) -> DataFrame:
    """Forecast each product's demand for 30 days and 48 months from the first of a month, using only earlier orders.

    Publishes both models and exports their quantiles. `actual` is populated for periods before `orders_end`.
    """
    return _forecast_series(
        *_load(spark, data_dir),
        resolve_output_dir(spark, out_dir),
        forecast_start,
        orders_end,
    )


def compute_sparse_naive_errors(
    history: DataFrame, freq: str, end_date: dt.date
) -> DataFrame:
    """Compute each item's one-step naive MAE from its first period until `end_date` (exclusive); missing periods are 0."""
    item_window = Window.partitionBy("item_id").orderBy("step")
    indexed_history = history.withColumn(
        "step", period_index("period_start", lit(end_date), freq)
    ).filter("step < 0")
    next_is_consecutive = lead("step").over(item_window) == col("step") + 1
    next_demand = when(next_is_consecutive, lead("demand").over(item_window)).otherwise(
        0
    )
    next_period_error = when(
        col("step") < -1, F.abs(next_demand - col("demand"))
    ).otherwise(0)
    post_gap_error = when(
        lag("step").over(item_window) < col("step") - 1, F.abs("demand")
    ).otherwise(0)
    errors_by_item = indexed_history.withColumn(
        "moved", next_period_error + post_gap_error
    ).groupBy(lit(freq).alias("freq"), "item_id")
    return errors_by_item.agg(
        try_divide(F.sum("moved"), -F.min("step") - 1).alias("naive_error")
    )


def demand_forecast_accuracy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    forecast_start: dt.date = FORECAST_START,
    orders_end: dt.date = ORDERS_END,
) -> DataFrame:
    """Backtest the median of `demand_forecast`, and write WAPE, RMSE, MASE and MAPE per product and overall."""
    output_dir, (series_by_freq, holidays) = resolve_output_dir(spark, out_dir), _load(
        spark, data_dir
    )
    forecast = _forecast_series(
        series_by_freq, holidays, output_dir, forecast_start, orders_end
    )
    predictions = forecast.withColumnsRenamed({"actual": "demand", "p50": "forecast"})
    naive_errors = union_all(
        *[
            compute_sparse_naive_errors(df, freq, forecast_start)
            for freq, df in series_by_freq.items()
        ]
    )
    accuracy = series_accuracy(
        predictions, naive_errors, ["freq", "item_id"], "period_start"
    ).drop("n_days")
    saved_accuracy = write_table(accuracy, f"{output_dir}/demand_accuracy")
    write_table(
        pooled_accuracy(predictions, saved_accuracy, ["freq"]),
        f"{output_dir}/demand_accuracy_overall",
    )
    return saved_accuracy


def build_forecast_rollup(export: DataFrame, daily_demand: DataFrame) -> DataFrame:
    """Sum exported daily quantiles by month, join actual demand, and flag demand up to the p90 sum as `covered`.

    Item IDs are uppercased for the join, dates may include a time, and negative quantiles are clipped to 0.
    A sum of daily quantiles is not itself a monthly quantile.
    """
    normalized_id = upper("item_id")
    cleaned = export.withColumns(
        {
            "item_id": normalized_id,
            "date": parse_dates("date", [ISO_DATE_PREFIX_PATTERN]),
        }
    )
    quantile_sums = {f"{name}_sum": F.sum(clip_lower(name, 0.0)) for name in QUANTILES}
    monthly_forecast = resample(
        cleaned, ["item_id"], "date", "M", "month_start", **quantile_sums
    )
    daily_actuals = daily_demand.withColumn("item_id", normalized_id)
    monthly_actuals = resample(
        daily_actuals,
        ["item_id"],
        "period_start",
        "M",
        "month_start",
        demand=F.sum("demand"),
    )
    rollup = monthly_forecast.join(
        monthly_actuals, ["item_id", "month_start"], "left"
    ).fillna(0, ["demand"])
    return rollup.withColumn("covered", col("demand") <= col("p90_sum"))


def roll_up_forecast_export(
    spark: SparkSession, export_dir: str, data_dir: str
) -> DataFrame:
    """Read all CSV files of a daily forecast export, and compare its monthly sums with actual demand."""
    export = read_csv(spark, export_dir, EXPORT_SCHEMA)
    return build_forecast_rollup(
        export, aggregate_daily_demand(read_order_exports(spark, data_dir))
    )
