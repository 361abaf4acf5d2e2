"""Long-format price table for dashboards: one row per board, day, grade and measure, with a `tag`.

A delivery covers its full date range for every grade it contains, including days it has no rows for.
When deliveries overlap, the one whose file name sorts last takes precedence.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from tablewright.functions.dates import period_range
from tablewright.functions.numbers import finite_or_null
from tablewright.operators.joins import join_group_columns, with_group_aggregates
from tablewright.operators.reshape import melt, pad_categories, union_all
from tablewright.plans.prices.forecasts import (
    HORIZON_DAYS,
    build_baseline_forecast,
    export_forecast,
    read_forecast,
)
from tablewright.plans.prices.series import (
    MINOR_GRADES,
    SERIES_DAY_KEYS,
    VALID_ROW_FILTER,
    compute_board_cutoffs,
    complete_series,
    aggregate_daily_prices,
)
from tablewright.runtime import run_concurrently, materialize, resolve_output_dir
from tablewright.sources.sinks import (
    DATE_PARTS,
    read_parquet_or_empty,
    with_date_parts,
    write_table,
)
from tablewright.sources.tables import PRICE_MEASURES, SCHEMAS, read_table
from tablewright.sources.versions import new_version
from tablewright.streaming.arrivals import (
    read_csv_stream,
    await_queries,
    handle_new_files,
)
from tablewright.streaming.slices import upsert_by_key, archive_and_union_related_rows

REAL, FORECAST = "real", "forecast"
DELIVERY_KEYS = ["board_id", "source_file"]
# A correction rewrites only the affected month partitions in its board bucket. Do not change these for an existing table.
BOARDS_PER_BUCKET, BUCKETS = 16, 1_024

_ACTUALS_SCHEMA = "board_id bigint, trade_date date, grade string, measure string, value double, tag string, source_file string"


def get_covered_days(deliveries: DataFrame) -> DataFrame:
    """Return each board, grade and day covered by any delivery, with the `source_file` that takes precedence."""
    grouped = deliveries.filter(VALID_ROW_FILTER).groupBy(*DELIVERY_KEYS, "grade")
    grade_ranges = grouped.agg(
        F.min("trade_date").alias("low"), F.max("trade_date").alias("high")
    )
    delivery_ranges = with_group_aggregates(
        grade_ranges, DELIVERY_KEYS, first=F.min("low"), last=F.max("high")
    )
    days = delivery_ranges.withColumn(
        "trade_date", explode(period_range(col("first"), col("last")))
    )
    return days.groupBy(*SERIES_DAY_KEYS).agg(F.max("source_file").alias("source_file"))


def actual_prices(deliveries: DataFrame, days: DataFrame) -> DataFrame:
    """Deduplicate the valid rows that match `days` (from `get_covered_days`) and unpivot them to long format."""
    latest = join_group_columns(
        deliveries.filter(VALID_ROW_FILTER).distinct(),
        days,
        [*SERIES_DAY_KEYS, "source_file"],
        "left_semi",
    )
    long_df = melt(
        latest,
        ["board_id", "trade_date", "grade", "source_file"],
        PRICE_MEASURES,
        "measure",
    )
    return long_df.withColumns({"value": finite_or_null("value"), "tag": lit(REAL)})


def apply_deliveries(deliveries: DataFrame, out_dir: str) -> None:
    """Upsert complete deliveries into the actual prices table and quarantine invalid rows.

    Each covered day also gets a marker row with a null measure that records its source file. If that file has no
    data for the day, the marker acts as a tombstone, so a late-arriving older delivery cannot restore stale rows.
    """
    bucket = expr(f"int(pmod(board_id div {BOARDS_PER_BUCKET}, {BUCKETS}))")

    def upsert_prices() -> None:
        days = materialize(get_covered_days(deliveries))
        updates = union_all(
            actual_prices(deliveries, days), days.withColumn("tag", lit(REAL))
        )
        bucketed = with_date_parts(updates, "trade_date", "month").withColumn(
            "bucket", bucket
        )
        upsert_by_key(
            bucketed,
            f"{out_dir}/prices",
            ["tag", *DATE_PARTS["month"], "bucket"],
            SERIES_DAY_KEYS,
            "source_file",
        )

    def quarantine_invalid_rows() -> None:
        invalid_rows = deliveries.filter(f"NOT ({VALID_ROW_FILTER})").withColumn(
            "bucket", bucket
        )
        upsert_by_key(
            invalid_rows,
            f"{out_dir}/quarantine/price_deliveries",
            ["bucket"],
            DELIVERY_KEYS,
        )

    run_concurrently(deliveries.sparkSession, upsert_prices, quarantine_invalid_rows)


def read_actual_prices(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the actual prices written by `apply_deliveries`, excluding its marker rows."""
    stored = read_parquet_or_empty(spark, f"{out_dir}/prices", _ACTUALS_SCHEMA)
    return stored.filter((col("tag") == REAL) & col("measure").isNotNull())


def ingest_price_deliveries(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest the CSV deliveries that have arrived since the last run and return the current actual prices.

    A delivery may be split across multiple files and micro-batches.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    stream_df = read_csv_stream(
        spark, landing_dir, SCHEMAS["market_prices"], files_per_batch
    )

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        apply_deliveries(
            archive_and_union_related_rows(
                batch_df, f"{output_dir}/received_prices", batch_id, DELIVERY_KEYS
            ),
            output_dir,
        )

    await_queries(
        handle_new_files(stream_df, handle_batch, f"{output_dir}/progress/prices")
    )
    return read_actual_prices(spark, output_dir)


def union_actuals_and_forecast(actuals: DataFrame, forecast: DataFrame) -> DataFrame:
    """Union the actuals and the median forecast in long format, padding grades that have no forecast with nulls."""
    medians = forecast.selectExpr(
        "board_id", "forecast_date AS trade_date", "grade", "p50 AS value"
    )
    padded = pad_categories(medians, ["board_id", "trade_date"], "grade", MINOR_GRADES)
    tagged = padded.withColumns({"measure": lit("price_total"), "tag": lit(FORECAST)})
    return union_all(actuals.drop("source_file"), tagged)


def price_forecast_dashboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Run the price pipeline end to end: prepare the series, export forecasts and publish the dashboard table.

    Each board's history is truncated at its training cutoff, after which its forecast starts.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    version = new_version()
    deliveries = read_table(spark, data_dir, "market_prices")
    prices = materialize(aggregate_daily_prices(deliveries))
    export_forecast(
        build_baseline_forecast(complete_series(prices), horizon),
        f"{output_dir}/price_baseline",
        version,
    )

    days = join_group_columns(
        get_covered_days(deliveries),
        compute_board_cutoffs(prices),
        ["board_id"],
        "left",
    )
    history = actual_prices(
        deliveries, days.filter("cutoff IS NULL OR trade_date <= cutoff")
    )
    dashboard = union_actuals_and_forecast(
        history, read_forecast(spark, f"{output_dir}/price_baseline", version)
    )
    return write_table(dashboard, f"{output_dir}/price_dashboard")
