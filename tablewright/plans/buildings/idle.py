"""Analyze and model idle room temperatures on winter mornings before heating starts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, hour, lit

from tablewright.functions.dates import calendar_features
from tablewright.functions.logic import alias_columns
from tablewright.models.encoding import one_hot
from tablewright.models.forests import ForestSettings, fit_forest
from tablewright.models.regression_metrics import mae_confidence_half_width
from tablewright.operators.profiling import summary_stats
from tablewright.operators.splits import TEST_FILTER, TRAIN_FILTER, split_random
from tablewright.plans.buildings.floors import (
    AIR_HANDLERS,
    FLOOR_KEYS,
    filter_heated_days,
    load_floors,
)
from tablewright.runtime import materialize

OPENING_HOUR = 8


def extract_idle_periods(readings: DataFrame) -> DataFrame:
    """Return room and outdoor temperatures before 08:00 on heated days, while the air handler or all fan coils are off."""
    is_idle = (hour("ts") < OPENING_HOUR) & (
        (col("fan_minutes") == 0) | (col("fcu_on") == 0)
    )
    return (
        filter_heated_days(readings)
        .filter(is_idle)
        .select(*FLOOR_KEYS, "ts", "return_temp", "outdoor_temp")
        .dropna()
    )


def idle_temperature_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per floor for idle room temperature minus outdoor temperature."""
    idle_readings = extract_idle_periods(load_floors(spark, data_dir).readings)
    gaps = materialize(
        idle_readings.select(
            *FLOOR_KEYS, (col("return_temp") - col("outdoor_temp")).alias("gap")
        )
    )
    column_aliases = {f"{stat}_gap": stat for stat in ("min", "max", "mean", "median")}
    column_aliases |= {"var_gap": "variance", "std_gap": "std"}
    return summary_stats(gaps, "gap", FLOOR_KEYS).select(
        *FLOOR_KEYS, col("n_values").alias("n_readings"), *alias_columns(column_aliases)
    )


def idle_temperature_model(
    spark: SparkSession, data_dir: str, forest: ForestSettings = ForestSettings()
) -> DataFrame:
    """Predict idle room temperature from outdoor temperature, month, hour and floor, training on 70% of the rows.

    The band around each prediction is the 95% confidence interval of the mean absolute test error.
    """
    derived_features = calendar_features("ts", ["month", "hour"]) | one_hot(
        {"floor": list(AIR_HANDLERS.values())}
    )
    idle_readings = split_random(
        extract_idle_periods(load_floors(spark, data_dir).readings),
        0.7,
        forest.seed,
        [*FLOOR_KEYS, "ts"],
    )
    idle_readings = materialize(idle_readings.withColumns(derived_features))
    model = fit_forest(
        idle_readings.filter(TRAIN_FILTER),
        ["outdoor_temp", *derived_features],
        "return_temp",
        forest,
    )
    predictions = model.predict(idle_readings, "predicted").select(
        *FLOOR_KEYS, "ts", "return_temp", "split", "predicted"
    )
    half_width = lit(
        mae_confidence_half_width(
            predictions.filter(TEST_FILTER), "return_temp", "predicted"
        )
    ).cast("double")
    return predictions.withColumns(
        {
            "half_width": half_width,
            "band_low": predictions.predicted - half_width,
            "band_high": predictions.predicted + half_width,
        }
    )
