"""Telemetry profiling jobs: distributions, missing values, outliers, correlations and daily weather."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    hour,
    percentile_approx,
    sort_array,
    try_divide,
    when,
)

from tablewright.functions.logic import label_by_priority, alias_columns
from tablewright.functions.numbers import sum_or_zero
from tablewright.operators.calendars import resample
from tablewright.operators.correlation import flag_correlated_pairs, correlation_matrix
from tablewright.operators.profiling import (
    iqr_fences,
    flag_outliers,
    magnitude_bucket,
    null_patterns,
    summary_stats,
)
from tablewright.operators.reshape import melt
from tablewright.plans.greenhouse.messages import (
    CONTINUOUS_SENSORS,
    FIELDS,
    MINUTE_COLUMN,
    READING_KEY_COLUMNS,
    SENSORS,
    load_readings,
)
from tablewright.runtime import (
    run_concurrently,
    create_local_df,
    materialize,
    resolve_output_dir,
)
from tablewright.sources.sinks import write_csv, write_table

DAY, NIGHT = 1, 2


def telemetry_column_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile every field and write the list of empty or constant fields to drop."""
    long_df = melt(
        materialize(load_readings(spark, data_dir).select(FIELDS)), [], FIELDS
    )
    verdict = label_by_priority(
        {"empty": col("n_distinct") == 0, "constant": col("n_distinct") == 1}, "keep"
    )
    fields = create_local_df(spark, zip(FIELDS), "field string")
    field_stats = fields.join(
        summary_stats(long_df, "value", ["field"]), "field", "left"
    )
    profile = field_stats.fillna(0, ["n_null", "n_values", "n_distinct"]).select(
        "field",
        "n_null",
        try_divide("n_null", col("n_null") + col("n_values")).alias("null_rate"),
        "n_distinct",
        *alias_columns(
            {f"{stat}_value": stat for stat in ("min", "max", "mean", "median", "std")}
        ),
        magnitude_bucket(col("max")).alias("band"),
        verdict.alias("verdict"),
    )
    profile = materialize(profile)
    fields_to_drop = profile.filter("verdict <> 'keep'").select("field", "verdict")
    write_table(
        fields_to_drop, f"{resolve_output_dir(spark, out_dir)}/telemetry_fields_to_drop"
    )
    return profile


def telemetry_null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group fields that are null on exactly the same rows, which suggests a shared device or line."""
    return null_patterns(load_readings(spark, data_dir), FIELDS)


def telemetry_outliers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count outliers per controller and sensor, using IQR fences and a z-score threshold of 3.

    Exports the summary as CSV and writes each outlier reading with a flag per detection method.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    group_keys = ["controller_id", "field"]
    readings = materialize(
        load_readings(spark, data_dir).select(*READING_KEY_COLUMNS, *CONTINUOUS_SENSORS)
    )
    flagged = flag_outliers(
        melt(readings, READING_KEY_COLUMNS, CONTINUOUS_SENSORS),
        "value",
        group_keys,
        tolerance=1e-9,
    )
    methods = ("iqr", "z")
    summary = flagged.groupBy(*group_keys).agg(
        count("*").alias("n_values"),
        *[F.max(quartile).alias(quartile) for quartile in ("q1", "q3")],
        *[
            count_if(f"{method}_outlier").alias(f"{method}_outliers")
            for method in methods
        ],
        *[
            (count_if(f"{method}_outlier") / count("*")).alias(f"{method}_share")
            for method in methods
        ],
    )
    summary, _ = run_concurrently(
        spark,
        lambda: materialize(summary),
        lambda: write_table(
            flagged.filter("iqr_outlier OR z_outlier"),
            f"{output_dir}/telemetry_outlying_readings",
        ),
    )
    write_csv(summary, f"{output_dir}/telemetry_outlier_summary")
    return summary


def telemetry_quartiles_approx(
    spark: SparkSession, data_dir: str, accuracy: int = 1_000
) -> DataFrame:
    """Estimate quartiles and IQR fences per site and sensor in one pass.

    The relative rank error is at most `1 / accuracy`.
    """
    long_df = melt(
        load_readings(spark, data_dir), ["gsm_key"], CONTINUOUS_SENSORS
    ).filter("value IS NOT NULL")
    quartiles = percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    estimates = long_df.groupBy("gsm_key", "field").agg(
        count("*").alias("n_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        *[quartiles[i].alias(f"q{i + 1}") for i in range(3)],
    )
    return estimates.withColumns(iqr_fences())


def telemetry_correlations(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Compute pairwise sensor correlations and count the highly correlated pairs for each sensor."""
    return flag_correlated_pairs(
        materialize(correlation_matrix(load_readings(spark, data_dir), SENSORS)),
        threshold,
    )


def telemetry_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily weather per site across its controllers, including the hours reported as day and as night."""
    temperature_col = "sensor_outer_temperature_1"
    day_hours, night_hours = (
        sort_array(collect_set(when(col("day_night") == state, hour(MINUTE_COLUMN))))
        for state in (DAY, NIGHT)
    )
    return resample(
        load_readings(spark, data_dir),
        ["gsm_key"],
        MINUTE_COLUMN,
        "D",
        period="weather_date",
        n_readings=count("*"),
        temp_min=F.min(temperature_col),
        temp_max=F.max(temperature_col),
        temp_avg=avg(temperature_col),
        light_avg=avg("sensor_outer_light_1"),
        rain_total=sum_or_zero("sensor_rain_1"),
        day_hours=day_hours,
        night_hours=night_hours,
    )
