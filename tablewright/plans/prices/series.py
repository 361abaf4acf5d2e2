"""Gap-filled daily price series per board and grade, with export, decomposition and imputation jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnull, struct

from tablewright.functions.logic import mask_values
from tablewright.functions.numbers import finite_or_null
from tablewright.operators.calendars import complete_calendar, seasonal_decompose
from tablewright.operators.joins import join_group_columns
from tablewright.operators.repair import impute_nearest
from tablewright.operators.series import Series, forward_backward_fill
from tablewright.operators.splits import TRAIN_FILTER, split_by_condition, time_cutoffs
from tablewright.runtime import run_concurrently, materialize, resolve_output_dir
from tablewright.sources.files import read_csv
from tablewright.sources.sinks import write_csv, write_table
from tablewright.sources.tables import SCHEMAS, read_table

# Grades that are published but not forecast.
MINOR_GRADES = ("sow", "offgrade")
SERIES_KEYS = ["board_id", "grade"]
SERIES_DAY_KEYS = [*SERIES_KEYS, "trade_date"]
VALID_ROW_FILTER = "trade_date IS NOT NULL AND grade IS NOT NULL"
TRAIN_SHARE = 0.8


def aggregate_daily_prices(deliveries: DataFrame) -> DataFrame:
    """Compute `demand` per series and day: the maximum finite `price_total` in the file whose name sorts last."""
    eligible_rows = deliveries.filter(VALID_ROW_FILTER).filter(
        ~col("grade").isin(*MINOR_GRADES)
    )
    latest = F.max(struct("source_file", finite_or_null("price_total").alias("price")))
    return eligible_rows.groupBy(*SERIES_DAY_KEYS).agg(latest["price"].alias("demand"))


def compute_board_cutoffs(
    prices: DataFrame, train_fraction: float = TRAIN_SHARE
) -> DataFrame:
    """Compute each board's last training date as `cutoff`, given the output of `aggregate_daily_prices`."""
    board_dates = prices.select("board_id", "trade_date").distinct()
    return time_cutoffs(
        board_dates, Series(["board_id"], ["trade_date"]), train_fraction
    )


def complete_series(
    prices: DataFrame, train_fraction: float = TRAIN_SHARE
) -> DataFrame:
    """Gap-fill each grade over its board's full date range and add a chronological train/test `split`.

    Days without an observed price are flagged as `imputed` and forward-filled; leading gaps are backward-filled.
    """
    daily = complete_calendar(prices, SERIES_KEYS, "trade_date", range_by=["board_id"])
    daily = join_group_columns(
        daily, compute_board_cutoffs(prices, train_fraction), ["board_id"]
    ).withColumn("imputed", isnull("demand"))
    daily = split_by_condition(daily, col("trade_date") <= col("cutoff")).drop("cutoff")
    return forward_backward_fill(daily, Series(SERIES_KEYS, ["trade_date"]), ["demand"])


def load_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw price table and build the gap-filled daily series."""
    return complete_series(
        materialize(
            aggregate_daily_prices(read_table(spark, data_dir, "market_prices"))
        )
    )


def export_forecast_input(
    spark: SparkSession, delivery_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build gap-filled daily series from a directory of CSV deliveries and export the training split for forecasting.

    The export is named after its date range. Rows without a date or grade are quarantined.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    deliveries = read_csv(spark, delivery_dir, SCHEMAS["market_prices"])
    series, _ = run_concurrently(
        spark,
        lambda: materialize(
            complete_series(materialize(aggregate_daily_prices(deliveries)))
        ),
        lambda: write_table(
            deliveries.filter(f"NOT ({VALID_ROW_FILTER})"),
            f"{output_dir}/quarantine/market_prices",
        ),
    )
    item_id = concat_ws("_", *SERIES_KEYS).alias("item_id")
    train_df = series.filter(TRAIN_FILTER).select(
        item_id, col("trade_date").alias("timestamp"), "demand"
    )
    start_date, end_date = train_df.agg(F.min("timestamp"), F.max("timestamp")).first()
    if start_date:
        write_csv(
            train_df, f"{output_dir}/forecast_input/prices_{start_date}_{end_date}"
        )
    return series


def price_seasonal_decomposition(
    spark: SparkSession, data_dir: str, period: int = 365
) -> DataFrame:
    """Decompose each price series spanning at least two years into trend, yearly seasonality and residual."""
    series = load_series(spark, data_dir).select(*SERIES_DAY_KEYS, "demand")
    return seasonal_decompose(series, SERIES_KEYS, "trade_date", "demand", period)


def price_nearest_imputation(
    spark: SparkSession, data_dir: str, neighbours: int = 20
) -> DataFrame:
    """Impute each missing price from the nearest observed days, with the forward-filled price for comparison."""
    series = load_series(spark, data_dir).withColumn(
        "own", mask_values("demand", col("imputed"))
    )
    imputed = impute_nearest(series, SERIES_KEYS, "trade_date", "own", neighbours)
    return imputed.select(
        *SERIES_DAY_KEYS,
        "n_neighbours",
        "nearest_fill",
        col("demand").alias("carried_fill"),
    )
