"""Flatten raw controller messages into one typed, wide row per controller and minute."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, when

from tablewright.functions.dates import parse_timestamp
from tablewright.functions.documents import parse_json_object
from tablewright.functions.logic import label_by_priority
from tablewright.functions.numbers import finite_or_null
from tablewright.operators.ranking import deduplicate_by_key
from tablewright.operators.reshape import with_column_evaluated_once
from tablewright.operators.series import Series, split_long_series
from tablewright.runtime import (
    run_concurrently,
    materialize,
    resolve_output_dir,
    spread,
)
from tablewright.sources.files import exists
from tablewright.sources.sinks import write_table
from tablewright.sources.tables import read_table

# JSON keys of a reading. `$` delimits the device, its zone or number, and an optional state.
_ZONE_SENSORS = (
    "inner_temperature1",
    "inner_hum1",
    "plantation_temperature_1",
    "plantation_hum_1",
    "inner_co2",
)
_SITE_SENSORS = (
    "outer_temperature",
    "outer_light",
    "wind_speed",
    "rain",
    "soil_ec",
    "soil_ph",
)
_WINDOWS = ("top_window$1", "top_window$2", "side_window$1")
READING_JSON_KEYS = (
    "day_night",
    *(f"sensor_{sensor}${zone}" for zone in (1, 2) for sensor in _ZONE_SENSORS),
    *(f"sensor_{sensor}$1" for sensor in _SITE_SENSORS),
    *(
        window + state
        for window in _WINDOWS
        for state in ("", "$run_status", "$auto_manual_mode")
    ),
)


def to_field_name(key: str) -> str:
    """Convert a JSON key to its column name."""
    return key.replace("$", "_")


MINUTE_COLUMN = "event_date_min"
READING_KEY_COLUMNS = ["controller_id", MINUTE_COLUMN]
FIELDS = [to_field_name(key) for key in READING_JSON_KEYS]
ACTUATORS = [to_field_name(window) for window in _WINDOWS]
SENSORS = [field for field in FIELDS if field.startswith("sensor_")]
CONTINUOUS_SENSORS = [field for field in SENSORS if field != "sensor_rain_1"]

_READING_SCHEMA = ", ".join(
    [f"{MINUTE_COLUMN} string", *(f"{field} double" for field in FIELDS)]
)


def parse_messages(feed: DataFrame) -> DataFrame:
    """Parse reading messages into typed columns, with a rejection `reason` for invalid messages.

    Keys may use any mix of `_` and `$`, literal or Unicode-escaped. A field is null unless it is a finite number.
    """
    normalized_json = replace(
        replace("data", lit("$"), lit("_")), lit(r"\u0024"), lit(r"\u005f")
    )
    messages = with_column_evaluated_once(
        feed.filter("data IS NOT NULL"),
        "_reading",
        parse_json_object(normalized_json, _READING_SCHEMA),
    )
    rejection_reason = label_by_priority(
        {
            "not a complete JSON object": col("_reading").isNull(),
            "no real time": col(MINUTE_COLUMN).isNull(),
        }
    )
    flattened = messages.drop("received_at", "control").select("*", "_reading.*")
    typed = flattened.withColumns(
        {
            MINUTE_COLUMN: parse_timestamp(MINUTE_COLUMN),
            **{field: finite_or_null(field) for field in FIELDS},
        }
    )
    return typed.withColumn("reason", rejection_reason).drop("_reading")


def get_latest_readings(messages: DataFrame) -> DataFrame:
    """Return the latest valid message per controller and minute, so corrections supersede earlier readings."""
    return deduplicate_by_key(
        messages.filter("reason IS NULL"), READING_KEY_COLUMNS, "message_id"
    ).select(*READING_KEY_COLUMNS, "gsm_key", *FIELDS)


def _telemetry_exists(spark: SparkSession, data_dir: str) -> bool:
    return exists(spark, f"{data_dir}/telemetry/_SUCCESS")


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings that `telemetry_flatten` wrote to `data_dir`, falling back to parsing the raw feed."""
    if _telemetry_exists(spark, data_dir):
        return spark.read.parquet(f"{data_dir}/telemetry")
    return get_latest_readings(
        parse_messages(spread(read_table(spark, data_dir, "greenhouse_feed")))
    )


def load_series(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Series]:
    """Load the readings as one time series per controller. For a raw feed, series sizes come from the unparsed rows."""
    feed = (
        None
        if _telemetry_exists(spark, data_dir)
        else read_table(spark, data_dir, "greenhouse_feed")
    )
    return split_long_series(
        load_readings(spark, data_dir),
        ["controller_id"],
        [MINUTE_COLUMN],
        sized_by=feed,
    )


def telemetry_flatten(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one typed row per controller and minute, and quarantine invalid messages with a rejection reason."""
    output_dir = resolve_output_dir(spark, out_dir)
    messages = parse_messages(spread(read_table(spark, data_dir, "greenhouse_feed")))
    is_invalid = col("reason").isNotNull()
    messages = materialize(messages.withColumn("data", when(is_invalid, col("data"))))
    quarantined = messages.filter(is_invalid).select(
        "message_id", "controller_id", "reason", "data"
    )
    saved_readings, _ = run_concurrently(
        spark,
        lambda: write_table(get_latest_readings(messages), f"{output_dir}/telemetry"),
        lambda: write_table(quarantined, f"{output_dir}/quarantine/greenhouse_feed"),
    )
    return saved_readings
