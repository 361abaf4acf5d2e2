"""Check that window actuators respond to commands and report consistent states."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from tablewright.functions.dates import parse_timestamp_to_minute
from tablewright.functions.logic import label_by_priority, mask_values
from tablewright.operators.calendars import match_time_bucket
from tablewright.operators.joins import join_group_columns, join_dimensions
from tablewright.operators.profiling import count_rows, distinct_profile
from tablewright.operators.ranking import deduplicate_by_key
from tablewright.operators.reshape import melt, unpivot_by_entity, union_all
from tablewright.plans.greenhouse.messages import (
    ACTUATORS,
    MINUTE_COLUMN,
    READING_KEY_COLUMNS,
    load_readings,
)
from tablewright.runtime import (
    run_concurrently,
    map_concurrently,
    materialize_table,
    resolve_output_dir,
)
from tablewright.sources.sinks import write_table
from tablewright.sources.tables import get_lookup_table, read_table, read_tables

MOVE_COMMANDS = ("Open", "Close")
RUNNING = 1
CLOSED, OPEN = 0, 100
# Composite key: site, controller within the site, and device within the controller.
DEVICE_KEYS = ["gsm_key", "controller_id", "device_no"]
JOIN_MATCH_FLAGS = ("device", "controller", "site")

_INPUT_NAMES = ("feed", "devices", "controllers", "sites")
_CONTEXT_COLUMNS = (
    *("event_date", "command", "duration", "actor", "reason", "client_ip"),
    *(
        "device_kind",
        "device_name",
        "nickname",
        "controller_model",
        "firmware",
        "site_name",
        "region",
        "crop",
    ),
    "n_commands",
)


def extract_move_commands(feed: DataFrame) -> DataFrame:
    """Return the distinct open and close commands per device and minute, excluding those with zero duration."""
    commands = feed.select("controller_id", "control.*").withColumn(
        MINUTE_COLUMN, parse_timestamp_to_minute("event_date")
    )
    move_commands = commands.filter(
        col("command").isin(*MOVE_COMMANDS) & ~col("duration").eqNullSafe(0)
    )
    return (
        move_commands.select(*READING_KEY_COLUMNS, "device_no", "command")
        .dropna()
        .distinct()
    )


def get_latest_devices(lookups: DataFrame) -> DataFrame:
    """Return the `actuator` and `nickname` from the latest lookup entry for each `device_no`."""
    return deduplicate_by_key(
        get_lookup_table(lookups, "device"), ["device_no"], "entry_id"
    ).drop("entry_id")


def command_status_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each device's minutes with an open or close command, grouped by the run status reported in that minute."""
    feed, lookups = read_tables(spark, data_dir, "greenhouse_feed", "lookups")
    status_columns = [f"{actuator}_run_status" for actuator in ACTUATORS]
    readings = load_readings(spark, data_dir).select(
        *READING_KEY_COLUMNS, *status_columns, lit(True).alias("_found")
    )
    command_minutes = join_dimensions(
        extract_move_commands(feed),
        (readings, {key: key for key in READING_KEY_COLUMNS}),
        (get_latest_devices(lookups), {"device_no": "device_no"}),
    )
    device_status = coalesce(
        *[
            when(col("actuator") == name, col(f"{name}_run_status"))
            for name in ACTUATORS
        ]
    )
    return command_minutes.groupBy(
        "controller_id",
        "device_no",
        "command",
        col("_found").isNotNull().alias("has_reading"),
        device_status.alias("run_status"),
        "actuator",
        "nickname",
    ).agg(count("*").alias("n_minutes"))


def actuator_state_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile window positions by site, day/night, control mode and run status to detect inconsistent states."""
    temperature_column = "sensor_inner_temperature1_1"
    actuator_columns = {
        name: {
            "position": name,
            "auto_manual_mode": f"{name}_auto_manual_mode",
            "run_status": f"{name}_run_status",
        }
        for name in ACTUATORS
    }
    states = unpivot_by_entity(
        load_readings(spark, data_dir),
        "actuator",
        actuator_columns,
        ["gsm_key", "day_night", temperature_column],
    )
    position = col("position")
    return states.groupBy(
        "gsm_key", "actuator", "day_night", "auto_manual_mode", "run_status"
    ).agg(
        count("*").alias("n_rows"),
        count_if(position == CLOSED).alias("n_closed"),
        count_if(position == OPEN).alias("n_open"),
        count_distinct(position).alias("n_positions"),
        F.min(position).alias("min_position"),
        F.max(position).alias("max_position"),
        avg(position).alias("mean_position"),
        avg(
            mask_values(temperature_column, ~col("run_status").eqNullSafe(RUNNING))
        ).alias("running_temp"),
    )


def command_minute_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each controller's window positions for the minutes when any of its devices was sent a move command."""
    commands = extract_move_commands(read_table(spark, data_dir, "greenhouse_feed"))
    readings = load_readings(spark, data_dir).select(*READING_KEY_COLUMNS, *ACTUATORS)
    return match_time_bucket(readings, commands, ["controller_id"], MINUTE_COLUMN)


def command_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fill rate and cardinality of command fields, grouped by `remote` (whether a client IP is present)."""
    feed = read_table(spark, data_dir, "greenhouse_feed").filter("control IS NOT NULL")
    commands = (
        feed.select("message_id", "control.*")
        .distinct()
        .withColumn("remote", isnotnull("client_ip"))
    )
    profile = distinct_profile(
        commands, ["device_no", "command", "duration", "actor", "reason"], ["remote"]
    )
    totals = commands.groupBy("remote").agg(count("*").alias("n_commands"))
    return profile.join(totals, "remote").withColumn(
        "filled_rate", col("n_values") / col("n_commands")
    )


def _get_latest_entries(
    dimension: DataFrame, keys: list[str], flag_column: str
) -> DataFrame:
    return (
        deduplicate_by_key(dimension, keys, "entry_id")
        .drop("entry_id")
        .withColumn(flag_column, lit(True))
    )


def build_equipment_dimension(
    devices: DataFrame, controllers: DataFrame, sites: DataFrame
) -> DataFrame:
    """Left-join each registered device to its controller and that controller's site. `JOIN_MATCH_FLAGS` mark matches."""
    site_keys = DEVICE_KEYS[:1]
    controller_keys = DEVICE_KEYS[:2]
    controllers = _get_latest_entries(controllers, controller_keys, "controller")
    controllers_with_sites = join_group_columns(
        controllers, _get_latest_entries(sites, site_keys, "site"), site_keys, "left"
    )
    return join_group_columns(
        _get_latest_entries(devices, DEVICE_KEYS, "device"),
        controllers_with_sites,
        controller_keys,
        "left",
    )


def _build_join_report(
    inputs: Mapping[str, DataFrame], commands: DataFrame
) -> DataFrame:
    """Report the row count of each input, and the total and matched command counts after each join."""
    match_flags = unpivot_by_entity(
        commands,
        "stage",
        {f"{flag}_link": {"found": flag} for flag in JOIN_MATCH_FLAGS},
        [],
    )
    match_counts = match_flags.groupBy("stage").agg(
        count("*").alias("n_rows"), count("found").alias("n_linked")
    )
    return union_all(
        melt(count_rows(inputs), [], list(inputs), "stage", "n_rows"), match_counts
    )


def device_command_context(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write commands enriched with device, controller and site attributes, plus the devices with no commands.

    An unmatched join also leaves the columns of later joins null. `n_commands` is the command count per device.
    Also writes a report of row counts for each input and after each join.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    inputs = {
        name: read_table(spark, data_dir, f"greenhouse_{name}") for name in _INPUT_NAMES
    }
    feed, *dimensions = inputs.values()
    commands = (
        feed.filter("control IS NOT NULL")
        .select("message_id", *DEVICE_KEYS[:2], "control.*")
        .distinct()
    )
    # Join the dimensions and counts first, so the commands are joined only once.
    equipment, commands = map_concurrently(
        spark, materialize_table, [build_equipment_dimension(*dimensions), commands]
    )
    all_devices = equipment.join(
        commands.groupBy(*DEVICE_KEYS).agg(count("*").alias("n_commands")),
        DEVICE_KEYS,
        "full",
    )
    status = label_by_priority(
        {"unlisted": isnull("device"), "never_commanded": isnull("n_commands")},
        "commanded",
    )
    all_devices = materialize_table(
        all_devices.withColumn("status", status).fillna(0, ["n_commands"])
    )

    commands = join_group_columns(commands, all_devices, DEVICE_KEYS)
    device_commands = union_all(commands, all_devices.filter("n_commands = 0")).select(
        "message_id", *DEVICE_KEYS, "status", *_CONTEXT_COLUMNS
    )
    saved_commands, _ = run_concurrently(
        spark,
        lambda: write_table(device_commands, f"{output_dir}/device_commands"),
        lambda: write_table(
            _build_join_report(inputs, commands), f"{output_dir}/device_command_report"
        ),
    )
    return saved_commands
