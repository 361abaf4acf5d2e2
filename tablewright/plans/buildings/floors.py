"""Build a repaired time series per floor from wide-format building exports, and compute heating utilization."""

from collections.abc import Mapping
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, month, to_date, when
from pyspark.sql.types import DoubleType

from tablewright.functions.numbers import finite_or_null, row_sum
from tablewright.operators.calendars import complete_calendar, resample
from tablewright.operators.correlation import grouped_correlations
from tablewright.operators.ranking import deduplicate_by_key
from tablewright.operators.repair import repair_readings
from tablewright.operators.reshape import select_columns, unpivot_by_entity
from tablewright.operators.series import Series, flag_steps, split_long_series
from tablewright.runtime import (
    run_concurrently,
    materialize,
    resolve_output_dir,
    get_shuffle_partitions,
)
from tablewright.sources.files import exists
from tablewright.sources.sinks import write_table
from tablewright.sources.tables import read_table

# Maps each air handler to the floor it serves. A floor's fan coil columns are named `fcu_<floor>_<number>`.
AIR_HANDLERS = {"ahu05": "1F", "ahu06": "2F", "ahu07": "3F"}
HANDLER_MEASURES = ("return_temp", "supply_temp", "mixed_temp", "fan_minutes")

READING_MINUTES = 15
MAX_STEP_DEGREES = 3.0
WINTER_MONTHS = (11, 12, 1, 2, 3)
MIN_HEATED_MINUTES = 60
READINGS_PER_TASK = 150_000

FLOOR_KEYS = ["building_id", "floor"]
FLOOR_DAY_KEYS = [*FLOOR_KEYS, "day"]
FLOOR_COLUMNS = [*FLOOR_KEYS, "ts", "outdoor_temp", *HANDLER_MEASURES, "fcu_on"]


class FloorReadings(NamedTuple):
    """Repaired floor readings and the `Series` that defines their partitioning and ordering."""

    readings: DataFrame
    series: Series

    def with_rising(self) -> DataFrame:
        """Return the readings with a `rising` flag: 1 where the room temperature exceeds the floor's previous reading."""
        return flag_steps(
            self.readings, self.series, "return_temp", "rising", threshold=1e-9
        )


def get_latest_readings(raw_df: DataFrame) -> DataFrame:
    """Deduplicate readings by building and timestamp, keeping the last received. Non-finite values become null."""
    latest_df = deduplicate_by_key(
        raw_df.filter("ts IS NOT NULL"), ["building_id", "ts"], "reading_id"
    )
    return latest_df.withColumns(
        {
            name: finite_or_null(name)
            for name in select_columns(raw_df, types=DoubleType)
        }
    )


def unpivot_floors(
    wide_df: DataFrame,
    air_handlers: Mapping[str, str],
    measures: tuple[str, ...],
    shared_columns: list[str],
) -> DataFrame:
    """Unpivot to one row per reading and `floor`, with its air handler's measures and the number of active fan coils."""
    columns_by_floor = {
        floor: {measure: f"{handler}_{measure}" for measure in measures}
        | {"fcu_on": row_sum(select_columns(wide_df, f"^fcu_{floor.lower()}_"))}
        for handler, floor in air_handlers.items()
    }
    return unpivot_by_entity(wide_df, "floor", columns_by_floor, shared_columns)


def _repartition_by_building(raw_df: DataFrame) -> DataFrame:
    """Repartition by building, scaling partitions with the row count because each task buffers its rows in several sorts."""
    num_partitions = -(-raw_df.count() // READINGS_PER_TASK)
    return (
        raw_df.repartition(
            max(num_partitions, get_shuffle_partitions(raw_df.sparkSession)),
            "building_id",
        )
        if num_partitions > 1
        else raw_df
    )


def repair_floor_readings(
    raw_df: DataFrame, air_handlers: Mapping[str, str] = AIR_HANDLERS
) -> FloorReadings:
    """Repair outdoor temperature spikes and room temperature dropouts, then unpivot by floor.

    The repair runs before the unpivot, so the shared outdoor series is sorted and repaired once for all floors.
    """
    wide_df, series = split_long_series(
        get_latest_readings(raw_df), ["building_id"], ["ts"], sized_by=raw_df
    )
    if series.span is None:
        wide_df = get_latest_readings(
            _repartition_by_building(raw_df.filter("ts IS NOT NULL"))
        )
    room_temp_columns = [f"{handler}_return_temp" for handler in air_handlers]
    wide_df = repair_readings(
        wide_df,
        series,
        MAX_STEP_DEGREES,
        spikes=["outdoor_temp"],
        dropouts=room_temp_columns,
    )
    shared_columns = [*series.piece, "ts", "outdoor_temp", "outdoor_temp_faulty"]
    return FloorReadings(
        unpivot_floors(
            wide_df,
            air_handlers,
            (*HANDLER_MEASURES, "return_temp_faulty"),
            shared_columns,
        ),
        series.per("floor"),
    )


def load_floors(spark: SparkSession, data_dir: str) -> FloorReadings:
    """Load the output of `hvac_floor_readings` from `data_dir` if present; otherwise compute it from the raw table."""
    if exists(spark, f"{data_dir}/floor_readings/_SUCCESS"):
        return FloorReadings(
            *split_long_series(
                spark.read.parquet(f"{data_dir}/floor_readings"), FLOOR_KEYS, ["ts"]
            )
        )
    return repair_floor_readings(read_table(spark, data_dir, "hvac_readings"))


def both_devices_on() -> Column:
    """Return a predicate that is true when the air handler and at least one fan coil were running."""
    return (col("fan_minutes") > 0) & (col("fcu_on") > 0)


def filter_winter_days(readings: DataFrame) -> DataFrame:
    """Filter readings to November through March and add the calendar `day`."""
    return readings.filter(month("ts").isin(*WINTER_MONTHS)).withColumn(
        "day", to_date("ts")
    )


def filter_heated_days(readings: DataFrame) -> DataFrame:
    """Filter readings to winter days on which the floor's air handler ran for more than an hour."""
    winter_readings = filter_winter_days(readings).withColumn(
        "_ran", F.sum("fan_minutes").over(Window.partitionBy(*FLOOR_DAY_KEYS))
    )
    return winter_readings.filter(col("_ran") > MIN_HEATED_MINUTES).drop("_ran")


def hvac_floor_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    air_handlers: Mapping[str, str] = AIR_HANDLERS,
) -> DataFrame:
    """Write a repaired time series and repair counts for each floor. Rows with a null timestamp are quarantined."""
    output_root = resolve_output_dir(spark, out_dir)
    raw_df = read_table(spark, data_dir, "hvac_readings")
    floors = repair_floor_readings(raw_df, air_handlers)
    readings, _ = run_concurrently(
        spark,
        lambda: write_table(
            floors.series.unsplit(floors.readings), f"{output_root}/floor_readings"
        ),
        lambda: write_table(
            raw_df.filter("ts IS NULL"), f"{output_root}/quarantine/hvac_readings"
        ),
    )
    repair_counts = readings.groupBy(*FLOOR_KEYS).agg(
        count_if("outdoor_temp_faulty").alias("spikes"),
        count_if("return_temp_faulty").alias("dropouts"),
        count_if(col("return_temp_faulty") & col("return_temp").isNotNull()).alias(
            "dropouts_filled"
        ),
    )
    write_table(repair_counts, f"{output_root}/floor_repairs")
    return readings.select(FLOOR_COLUMNS)


def hvac_utilization(
    spark: SparkSession, data_dir: str, air_handlers: Mapping[str, str] = AIR_HANDLERS
) -> DataFrame:
    """Compute operating hours and active days per floor and month. Months without readings are zero-filled."""
    wide_df = get_latest_readings(read_table(spark, data_dir, "hvac_readings"))
    daily_df = resample(
        unpivot_floors(wide_df, air_handlers, ("fan_minutes",), ["building_id", "ts"]),
        FLOOR_KEYS,
        "ts",
        "D",
        period="day",
        readings=count("*"),
        fan=F.sum("fan_minutes"),
        joint=F.sum(when(both_devices_on(), col("fan_minutes"))),
        active=bool_or(col("fan_minutes") > 0),
    )
    aggregations = {
        "n_readings": F.sum("readings"),
        "fan_hours": F.sum("fan") / 60,
        "joint_hours": F.sum("joint") / 60,
        "active_days": count_if("active").cast("int"),
    }
    monthly_df = materialize(
        resample(daily_df, FLOOR_KEYS, "day", "M", period="month_start", **aggregations)
    )
    return complete_calendar(monthly_df, FLOOR_KEYS, "month_start", "M").fillna(
        0, list(aggregations)
    )


def hvac_sensor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise sensor correlations per floor while its air handler is running, to identify redundant sensors."""
    column_pairs = combinations(
        sorted(["outdoor_temp", *HANDLER_MEASURES, "fcu_on"]), 2
    )
    return grouped_correlations(
        load_floors(spark, data_dir).readings.filter("fan_minutes > 0"),
        column_pairs,
        FLOOR_KEYS,
    )
