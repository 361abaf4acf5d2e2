"""Forecast day-ahead room temperature curves and estimate warm-up times from them."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    datediff,
    expr,
    hour,
    size,
    sort_array,
    struct,
    to_date,
    when,
)

from tablewright.functions.dates import minute_of_day
from tablewright.functions.logic import alias_columns
from tablewright.models.linear import LinearModel, fit_ridge
from tablewright.operators.episodes import (
    crossing_time,
    extract_first_run,
    build_sliding_windows,
    explode_horizon,
)
from tablewright.operators.series import Series, flag_steps
from tablewright.operators.splits import TEST_FILTER, TRAIN_FILTER, split_by_condition
from tablewright.plans.buildings.floors import (
    FLOOR_KEYS,
    FLOOR_DAY_KEYS,
    READING_MINUTES,
    filter_heated_days,
    load_floors,
)
from tablewright.plans.buildings.warmups import EPISODE_KEYS, measure_warmups
from tablewright.runtime import (
    repartition_by_row_count,
    materialize,
    resolve_output_dir,
)
from tablewright.sources.sinks import write_table
from tablewright.sources.versions import get_latest_version_path, publishing

READINGS_PER_DAY = 24 * 60 // READING_MINUTES
LOOK_BACK_DAYS = 7
FIRST_TEST_DAY = dt.date(2022, 4, 1)
RAMP_START_HOUR = 5
POINTS_PER_TASK = 400_000


def build_day_samples(
    heated_readings: DataFrame,
    look_back: int = LOOK_BACK_DAYS,
    horizon: int = 1,
    stride: int = 1,
    first_test_day: dt.date = FIRST_TEST_DAY,
) -> DataFrame:
    """Build sliding-window samples of room temperatures over each floor's complete heated days.

    `look_back`, `horizon` and `stride` count only those days. `contiguous` is false if a sample spans skipped days.
    """
    readings_with_counts = heated_readings.withColumn(
        "_readings", count("*").over(Window.partitionBy(*FLOOR_DAY_KEYS))
    )
    sorted_readings = sort_array(collect_list(struct("ts", "return_temp")))
    complete_days = (
        readings_with_counts.filter(
            (col("_readings") == READINGS_PER_DAY) & col("return_temp").isNotNull()
        )
        .groupBy(*FLOOR_DAY_KEYS)
        .agg(sorted_readings["return_temp"].alias("temperatures"))
        .filter(size("temperatures") == READINGS_PER_DAY)
    )
    samples = build_sliding_windows(
        complete_days,
        Series(FLOOR_KEYS, ["day"]),
        "temperatures",
        look_back,
        horizon,
        stride,
    ).select(
        *FLOOR_KEYS,
        col("target_start").alias("target_date"),
        "inputs",
        "targets",
        (datediff("target_end", "input_start") == look_back + horizon - 1).alias(
            "contiguous"
        ),
    )
    return split_by_condition(samples, col("target_date") < first_test_day)


def _lagged_input_sql(lag_days: int, step: str) -> str:
    return f"inputs[{(LOOK_BACK_DAYS - lag_days) * READINGS_PER_DAY} + {step}]"


def _weekly_mean_sql(step: str) -> str:
    return f"({' + '.join(_lagged_input_sql(lag_days, step) for lag_days in range(LOOK_BACK_DAYS, 0, -1))}) / {LOOK_BACK_DAYS}"


def _explode_target_steps(samples: DataFrame) -> DataFrame:
    return explode_horizon(samples, "target_date", "targets", READING_MINUTES, "actual")


def _step_features() -> dict[str, Column]:
    """Return same-time-of-day lag features for the past week, and the previous midnight's anomaly with exponential decay."""
    last_step = str(READINGS_PER_DAY - 1)
    anomaly_sql = f"({_lagged_input_sql(1, last_step)} - {_weekly_mean_sql(last_step)})"
    features = {
        "week_mean": _weekly_mean_sql("step"),
        "yesterday": _lagged_input_sql(1, "step"),
        "before": _lagged_input_sql(2, "step"),
    }
    features |= {
        f"carried_{decay_steps}": f"{anomaly_sql} * exp(-step / {decay_steps})"
        for decay_steps in (8, 24, 96)
    }
    return {name: expr(expression) for name, expression in features.items()}


def _round_to_hundredths(temperature: Column) -> Column:
    return F.round(F.round(temperature, 9), 2)


def forecast_mean_curves(samples: DataFrame) -> DataFrame:
    """Return a baseline day-ahead forecast: the past week's mean for each time of day, rounded to two decimals."""
    return _explode_target_steps(samples).select(
        *FLOOR_KEYS,
        "ts",
        _round_to_hundredths(expr(_weekly_mean_sql("step"))).alias("predicted"),
    )


def estimate_warmups(warmups: DataFrame, curves: DataFrame) -> DataFrame:
    """Estimate each warm-up's duration from that day's forecast curve, adding `predicted_minutes` and `error`.

    `curves` can come from any forecaster and must contain building, floor, `ts` and `predicted`. The duration is
    measured on the curve's first rising segment at or after 05:00. Warm-ups without a curve are dropped.
    """
    points = curves.select(
        *FLOOR_KEYS, to_date("ts").alias("episode_date"), "ts", "predicted"
    )
    flagged_points = flag_steps(
        repartition_by_row_count(points, EPISODE_KEYS, POINTS_PER_TASK),
        Series(EPISODE_KEYS, ["ts"]),
        "predicted",
        "rising",
    )
    ramp_points = extract_first_run(
        flagged_points,
        EPISODE_KEYS,
        "ts",
        (col("rising") == 1) & (hour("ts") >= RAMP_START_HOUR),
        READING_MINUTES,
    )
    point_struct = struct(
        minute_of_day("ts").alias("time"), col("predicted").alias("value")
    )
    ramps = ramp_points.groupBy(*EPISODE_KEYS).agg(
        sort_array(collect_list(point_struct)).alias("ramp")
    )

    start_minute, target_minute = (
        crossing_time(col("ramp"), F.round(name, 9))
        for name in ("start_temp", "target_temp")
    )
    warmups_with_forecast = warmups.join(
        points.select(EPISODE_KEYS).distinct(), EPISODE_KEYS
    ).join(ramps, EPISODE_KEYS, "left")
    estimates = warmups_with_forecast.select(
        *warmups.columns, (target_minute - start_minute).alias("predicted_minutes")
    )
    return estimates.withColumn(
        "error", col("operation_time") - col("predicted_minutes")
    )


def hvac_sequence_samples(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    look_back: int = LOOK_BACK_DAYS,
    horizon: int = 1,
    stride: int = 1,
    first_test_day: dt.date = FIRST_TEST_DAY,
) -> DataFrame:
    """Write train and test samples of room temperatures, each with `look_back` input days and `horizon` target days."""
    heated_readings = filter_heated_days(load_floors(spark, data_dir).readings)
    samples = build_day_samples(
        heated_readings, look_back, horizon, stride, first_test_day
    )
    return write_table(
        samples,
        f"{resolve_output_dir(spark, out_dir)}/temperature_samples",
        ["split"],
        few_folders=True,
    )


def publish_day_ahead_model(samples: DataFrame, model_dir: str) -> None:
    """Fit a single day-ahead room temperature model on samples from all floors, and publish it as a new version."""
    spark = samples.sparkSession
    features = _step_features()
    with publishing(spark, model_dir) as version_dir:
        fit_ridge(
            _explode_target_steps(samples).select("actual", *alias_columns(features)),
            list(features),
            ["actual"],
        ).save(spark, version_dir)


def forecast_curves(samples: DataFrame, model_dir: str) -> DataFrame:
    """Score each sample with the latest published model, returning `actual` and `predicted` in one row per `step`."""
    model = LinearModel.load(
        samples.sparkSession, get_latest_version_path(samples.sparkSession, model_dir)
    )
    features_df = _explode_target_steps(samples).withColumns(_step_features())
    return features_df.select(
        *FLOOR_KEYS,
        "ts",
        "step",
        "actual",
        model.prediction("actual").alias("predicted"),
    )


def hvac_day_ahead_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_test_day: dt.date = FIRST_TEST_DAY,
) -> DataFrame:
    """Train a single day-ahead room temperature model across all floors, and write its test set forecasts."""
    heated_readings = filter_heated_days(load_floors(spark, data_dir).readings)
    return _train_and_forecast_curves(
        heated_readings, resolve_output_dir(spark, out_dir), first_test_day
    )


def _train_and_forecast_curves(
    heated_readings: DataFrame, output_root: str, first_test_day: dt.date
) -> DataFrame:
    samples = materialize(
        build_day_samples(heated_readings, first_test_day=first_test_day)
    )
    publish_day_ahead_model(
        samples.filter(TRAIN_FILTER), f"{output_root}/day_ahead_model"
    )
    return write_table(
        forecast_curves(samples.filter(TEST_FILTER), f"{output_root}/day_ahead_model"),
        f"{output_root}/day_ahead_curves",
    )


def _load_heated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load heated-day readings partitioned by floor, or by floor and day if a floor's series is too long for one task."""
    floors = load_floors(spark, data_dir)
    heated_readings = filter_heated_days(floors.with_rising()).select(
        *FLOOR_DAY_KEYS, "ts", "return_temp", "fan_minutes", "rising"
    )
    return repartition_by_row_count(
        materialize(heated_readings),
        FLOOR_DAY_KEYS if floors.series.span else FLOOR_KEYS,
        POINTS_PER_TASK,
    )


def _with_stored_errors(estimates: DataFrame, path: str) -> DataFrame:
    estimates = materialize(estimates)
    error_metrics = estimates.groupBy(*FLOOR_KEYS).agg(
        avg(F.abs("error")).alias("mae"),
        F.min("error").alias("min_error"),
        F.max("error").alias("max_error"),
    )
    write_table(error_metrics, path)
    return estimates


def heating_time_to_target(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate warm-up times from the past week's mean curve, and write error metrics per floor."""
    heated_readings = _load_heated_readings(spark, data_dir)
    estimates = estimate_warmups(
        measure_warmups(heated_readings),
        forecast_mean_curves(materialize(build_day_samples(heated_readings))),
    )
    return _with_stored_errors(
        estimates, f"{resolve_output_dir(spark, out_dir)}/time_to_target_errors"
    )


def heating_time_from_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_test_day: dt.date = FIRST_TEST_DAY,
) -> DataFrame:
    """Train and publish the day-ahead model, then estimate warm-up times from its test set forecasts.

    Returns the estimates with the forecast `curve` and actual operating time, and writes error metrics per floor.
    """
    output_root = resolve_output_dir(spark, out_dir)
    heated_readings = _load_heated_readings(spark, data_dir)
    points = _train_and_forecast_curves(heated_readings, output_root, first_test_day)
    curve_expr = when(
        count("predicted") > 0,
        sort_array(collect_list(struct("step", "predicted")))["predicted"],
    )
    partitioned_points = repartition_by_row_count(
        points.withColumn("episode_date", to_date("ts")), EPISODE_KEYS, POINTS_PER_TASK
    )
    curves = partitioned_points.groupBy(*EPISODE_KEYS).agg(curve_expr.alias("curve"))
    rounded_points = points.withColumn(
        "predicted", _round_to_hundredths(col("predicted"))
    )
    estimates = estimate_warmups(
        measure_warmups(heated_readings).join(curves, EPISODE_KEYS), rounded_points
    )
    return _with_stored_errors(estimates, f"{output_root}/forecast_warmup_errors")
