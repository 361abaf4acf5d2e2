"""Correlate fares with the weather at each flight's origin airport."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from tablewright.functions.numbers import finite_or_null, sum_or_zero
from tablewright.operators.calendars import resample
from tablewright.operators.correlation import grouped_correlations
from tablewright.operators.joins import join_group_columns
from tablewright.operators.ranking import deduplicate_by_key
from tablewright.operators.reshape import rename_by_rule
from tablewright.plans.airline.fares import load_analysis_table
from tablewright.runtime import materialize_table, resolve_output_dir
from tablewright.sources.sinks import write_table
from tablewright.sources.tables import read_table

MEASURES = ("temp_min", "temp_max", "temp_avg", "precipitation_total", "cloudiness")
# Maps each date join key to the prefix for its weather columns.
DATE_COLUMN_PREFIXES = {"capture_date": "", "flight_departure_date": "departure_"}


def aggregate_daily_weather(observations: DataFrame) -> DataFrame:
    """Aggregate `MEASURES` per `airport` and `day`, keeping the latest of any duplicate hourly observations."""
    dedup_keys = ["airport", "observed_at"]
    temperature = finite_or_null("temperature")
    return resample(
        deduplicate_by_key(
            observations.dropna(subset=dedup_keys), dedup_keys, "observation_id"
        ),
        ["airport"],
        "observed_at",
        "D",
        period="day",
        temp_min=F.min(temperature),
        temp_max=F.max(temperature),
        temp_avg=avg(temperature),
        precipitation_total=sum_or_zero(finite_or_null("rain_mm")),
        cloudiness=avg("cloud_tenths"),
    )


def with_weather(
    fares: DataFrame, weather: DataFrame, date_column: str, prefix: str
) -> DataFrame:
    """Left join the output of `aggregate_daily_weather` on origin and `date_column`, preserving the row count."""
    join_key_mapping = {"airport": "startseg", "day": date_column}
    return join_group_columns(
        fares,
        rename_by_rule(weather, lambda name: join_key_mapping.get(name, prefix + name)),
        ["startseg", date_column],
        "left",
    )


def fare_weather_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the analysis table enriched with the origin's weather on the purchase and departure dates.

    Also writes the correlation between each weather column and the list fare, per origin.
    """
    output_root = resolve_output_dir(spark, out_dir)
    fares = load_analysis_table(spark, data_dir)
    weather = materialize_table(
        aggregate_daily_weather(read_table(spark, data_dir, "airport_weather"))
    )
    for date_column, prefix in DATE_COLUMN_PREFIXES.items():
        fares = with_weather(fares, weather, date_column, prefix)
    enriched_fares = write_table(fares, f"{output_root}/fare_weather")
    column_pairs = [
        (prefix + measure, "fix_fare")
        for prefix in DATE_COLUMN_PREFIXES.values()
        for measure in MEASURES
    ]
    write_table(
        grouped_correlations(enriched_fares, column_pairs, ["startseg"]),
        f"{output_root}/fare_weather_correlations",
    )
    return enriched_fares
