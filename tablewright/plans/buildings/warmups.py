"""Extract morning warm-up episodes from floor readings and train models to predict their duration."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date

from tablewright.models.encoding import one_hot
from tablewright.models.forests import ForestSettings, fit_forest
from tablewright.models.regression_metrics import compute_regression_metrics
from tablewright.operators.episodes import (
    summarize_episodes,
    extract_first_run,
    build_horizon_pairs,
)
from tablewright.operators.reshape import union_all
from tablewright.operators.splits import TRAIN_FILTER, split_by_time, split_by_condition
from tablewright.plans.buildings.floors import (
    AIR_HANDLERS,
    FLOOR_KEYS,
    FLOOR_COLUMNS,
    FLOOR_DAY_KEYS,
    READING_MINUTES,
    FloorReadings,
    both_devices_on,
    filter_heated_days,
    load_floors,
    filter_winter_days,
)
from tablewright.runtime import map_concurrently, materialize, resolve_output_dir
from tablewright.sources.sinks import write_csv, write_table

FIRST_TEST_DAY = dt.date(2022, 11, 1)
MAX_HORIZON = 50
EPISODE_KEYS = [*FLOOR_KEYS, "episode_date"]
CONDITION_COLUMNS = ("outdoor_temp", "supply_temp", "mixed_temp")


def heating_runs(floors: FloorReadings) -> DataFrame:
    """Return each winter day's first run of consecutive readings with both devices on and a rising temperature."""
    is_warming = both_devices_on() & (col("rising") == 1)
    runs = extract_first_run(
        filter_winter_days(floors.with_rising()),
        FLOOR_DAY_KEYS,
        "ts",
        is_warming,
        READING_MINUTES,
    )
    return runs.select(*FLOOR_COLUMNS, col("day").alias("episode_date"))


def summarize_runs(
    runs: DataFrame, first_test_day: dt.date = FIRST_TEST_DAY
) -> DataFrame:
    """Aggregate each run into an episode with its initial conditions, final temperature, operating time and split."""
    episodes = summarize_episodes(
        runs,
        EPISODE_KEYS,
        "ts",
        first={
            "start_ts": "ts",
            "start_temp": "return_temp",
            **{name: name for name in CONDITION_COLUMNS},
        },
        last={"target_temp": "return_temp"},
        operation_time=F.sum("fan_minutes"),
        n_readings=count("*").cast("int"),
    )
    return split_by_condition(episodes, col("episode_date") < first_test_day)


def build_run_pairs(runs: DataFrame, max_horizon: int | None = None) -> DataFrame:
    """Build all start/target pairs in each run with their operating time, at most `max_horizon` readings apart if set."""
    return build_horizon_pairs(
        runs, EPISODE_KEYS, "ts", "return_temp", "fan_minutes", max_horizon
    ).selectExpr(
        *FLOOR_KEYS,
        "ts AS start_ts",
        "horizon",
        "return_temp AS start_temp",
        "outdoor_temp",
        "reached AS target_temp",
        "spent AS operation_time",
    )


def measure_warmups(heated_readings: DataFrame) -> DataFrame:
    """Compute the temperature range and operating time of each heated day's first warm-up, including the prior reading.

    Only the air handler needs to be on. `heated_readings` is the output of `filter_heated_days` with a `rising` column.
    """
    is_warming = (col("fan_minutes") > 0) & (col("rising") == 1)
    runs = extract_first_run(
        heated_readings, FLOOR_DAY_KEYS, "ts", is_warming, READING_MINUTES, lead_in=True
    )
    return runs.groupBy(*FLOOR_KEYS, col("day").alias("episode_date")).agg(
        F.min("return_temp").alias("start_temp"),
        F.max("return_temp").alias("target_temp"),
        F.sum("fan_minutes").alias("operation_time"),
    )


def heating_episodes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_test_day: dt.date = FIRST_TEST_DAY,
) -> DataFrame:
    """Export the first warm-up per floor and winter day, partitioned by floor and split, and write its readings."""
    output_dir = resolve_output_dir(spark, out_dir)
    runs = write_table(
        heating_runs(load_floors(spark, data_dir)), f"{output_dir}/heating_runs"
    )
    episodes = summarize_runs(runs, first_test_day)
    write_csv(episodes, f"{output_dir}/heating_episodes", ["floor", "split"])
    return episodes


def heating_horizon_pairs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_horizon: int = MAX_HORIZON,
) -> DataFrame:
    """Write each warm-up's start/target pairs as training examples to augment the small set of episodes."""
    pairs = build_run_pairs(heating_runs(load_floors(spark, data_dir)), max_horizon)
    return write_table(pairs, f"{resolve_output_dir(spark, out_dir)}/heating_pairs")


def warmup_validation_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each heated day's observed warm-up as ground truth for time-to-target estimates."""
    return measure_warmups(
        filter_heated_days(load_floors(spark, data_dir).with_rising())
    )


def _with_temperature_rise(examples: DataFrame) -> DataFrame:
    """Add the temperature rise, the key predictor, as its own feature because trees split on one column at a time."""
    return examples.withColumn("rise", col("target_temp") - col("start_temp"))


def heating_time_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_test_day: dt.date = FIRST_TEST_DAY,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Predict warm-up minutes with one forest per floor name, and write error metrics per floor and split."""
    episodes = summarize_runs(
        heating_runs(load_floors(spark, data_dir)), first_test_day
    ).dropna()
    episodes = materialize(_with_temperature_rise(episodes))
    feature_columns = ["start_temp", "target_temp", "rise", *CONDITION_COLUMNS]

    def fit_and_predict(floor: str) -> DataFrame:
        floor_episodes = episodes.filter(col("floor") == floor)
        model = fit_forest(
            floor_episodes.filter(TRAIN_FILTER),
            feature_columns,
            "operation_time",
            forest,
        )
        return model.predict(floor_episodes, "predicted_minutes").select(
            *EPISODE_KEYS, "split", "operation_time", "predicted_minutes"
        )

    predictions = materialize(
        union_all(*map_concurrently(spark, fit_and_predict, AIR_HANDLERS.values()))
    )
    metrics = compute_regression_metrics(
        predictions, "operation_time", "predicted_minutes", ["floor", "split"]
    )
    write_table(metrics, f"{resolve_output_dir(spark, out_dir)}/heating_time_errors")
    return predictions


def heating_pair_model(
    spark: SparkSession,
    data_dir: str,
    train_share: float = 0.8,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit an operating-time model on all pairs from the earlier warm-ups, and return metrics per floor and split."""
    pairs = (
        build_run_pairs(heating_runs(load_floors(spark, data_dir)))
        .dropna()
        .withColumn("day", to_date("start_ts"))
    )
    floor_indicators = one_hot({"floor": list(AIR_HANDLERS.values())})
    pairs = split_by_time(
        materialize(_with_temperature_rise(pairs).withColumns(floor_indicators)),
        "day",
        train_share,
    )
    feature_columns = [
        "start_temp",
        "target_temp",
        "rise",
        "outdoor_temp",
        *floor_indicators,
    ]
    model = fit_forest(
        pairs.filter(TRAIN_FILTER), feature_columns, "operation_time", forest
    )
    metrics = compute_regression_metrics(
        model.predict(pairs, "predicted"),
        "operation_time",
        "predicted",
        ["floor", "split"],
    )
    return metrics.select("floor", "split", "n_rows", "rmse", "mape", "r2")
