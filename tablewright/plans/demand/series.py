"""Daily and monthly demand per product, exported for forecasting."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tablewright.functions.numbers import sum_or_zero
from tablewright.operators.calendars import resample
from tablewright.operators.reshape import union_all
from tablewright.runtime import map_concurrently, materialize, resolve_output_dir
from tablewright.sources.sinks import write_csv
from tablewright.sources.tables import SCHEMAS, table_path

FORECAST_START = dt.date(2022, 1, 1)
FREQUENCIES = {"D": "daily", "M": "monthly"}


def read_order_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all `shop_orders*.parquet` exports, unioned by column name with nulls for missing columns."""
    return spark.read.schema(SCHEMAS["shop_orders"]).parquet(
        table_path(data_dir, "shop_orders*")
    )


def aggregate_daily_demand(orders: DataFrame) -> DataFrame:
    """Sum the ordered quantity per `item_id` for each day with order lines. Product returns can make it negative."""
    order_lines = orders.filter(
        "prod_cd IS NOT NULL AND reg_dt IS NOT NULL"
    ).withColumnRenamed("prod_cd", "item_id")
    return resample(
        order_lines, ["item_id"], "reg_dt", "D", demand=sum_or_zero("prod_qty")
    )


def build_demand_series(orders: DataFrame) -> dict[str, DataFrame]:
    """Return demand series keyed by frequency. Monthly totals reuse the daily ones, so orders are aggregated once."""
    daily_demand = materialize(aggregate_daily_demand(orders))
    return {
        "D": daily_demand,
        "M": materialize(
            resample(
                daily_demand, ["item_id"], "period_start", "M", demand=F.sum("demand")
            )
        ),
    }


def demand_series_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    forecast_start: dt.date = FORECAST_START,
) -> DataFrame:
    """Export daily and monthly demand per product as CSV, both in full and for the training periods only."""
    output_dir = resolve_output_dir(spark, out_dir)
    series_by_freq = build_demand_series(read_order_exports(spark, data_dir))
    is_train = col("period_start") < forecast_start
    exports = {name: series_by_freq[freq] for freq, name in FREQUENCIES.items()}
    exports |= {f"{name}_train": df.filter(is_train) for name, df in exports.items()}

    def write_export(name: str) -> None:
        write_csv(
            exports[name].withColumnRenamed("period_start", "timestamp"),
            f"{output_dir}/demand/{name}",
        )

    map_concurrently(spark, write_export, exports)
    labeled_series = [
        df.select(lit(freq).alias("freq"), "*", is_train.alias("is_train"))
        for freq, df in series_by_freq.items()
    ]
    return union_all(*labeled_series)
