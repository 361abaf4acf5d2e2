"""Production fare model pipeline: training snapshots, training, publishing and batch scoring."""

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, when

from tablewright.models.forests import Forest, ForestSettings, fit_forest
from tablewright.models.regression_metrics import error_percentiles
from tablewright.operators.joins import join_group_columns
from tablewright.operators.profiling import row_count_funnel
from tablewright.operators.ranking import top_k
from tablewright.operators.splits import TEST_FILTER, TRAIN_FILTER, split_random
from tablewright.plans.airline.fares import TICKET
from tablewright.plans.airline.sales import (
    FLAG_COLUMNS,
    HUB,
    ISLAND,
    build_enriched_sales,
    direction_flag,
    join_bookings,
    join_flights,
    with_flags,
    with_sale_features,
)
from tablewright.plans.airline.seats import aggregate_daily_loads
from tablewright.plans.airline.staging import (
    DEPARTURE_KEYS,
    SNAPSHOT_KEYS,
    Staged,
    backfill_staging,
    load_staged,
    read_staging,
)
from tablewright.runtime import (
    run_concurrently,
    map_concurrently,
    materialize,
    resolve_output_dir,
)
from tablewright.sources.files import get_trailing_month_range
from tablewright.sources.sinks import write_table
from tablewright.sources.tables import read_table
from tablewright.sources.versions import (
    latest_version,
    publishing,
    read_latest_snapshot,
    version_path,
    write_snapshot,
)

END_MONTH = "2022-12"
LOOK_BACK_DAYS = 3_650

_MEASURES = (
    "total_sold_seats",
    "remain_seats",
    "remain_days",
    "departure_hour",
    "departure_minute",
    "minute_of_day",
)
MODEL_FEATURES = (*_MEASURES, *FLAG_COLUMNS)


def build_training_table(
    coupons: DataFrame, bookings: DataFrame, flights: DataFrame
) -> DataFrame:
    """Return the paid fare and model features per distinct economy ticket, booking and flight, dropping rows with nulls."""
    sales = with_flags(build_enriched_sales(coupons, bookings, flights))
    sale_columns = [
        "fare_class",
        "startseg",
        "fare",
        "sold_seats",
        *_MEASURES,
        "departureweekday",
        "issueweekday",
    ]
    return sales.select(*TICKET, *sale_columns, *FLAG_COLUMNS).dropna()


def filter_look_back_period(
    staged: Staged, end_month: str, look_back_days: int
) -> Staged:
    """Filter coupons and bookings to the look-back period, leaving flights unchanged."""
    in_period = col("capture_date").between(
        *get_trailing_month_range(end_month, look_back_days)
    )
    return staged._replace(
        coupons=staged.coupons.filter(in_period),
        bookings=staged.bookings.filter(in_period),
    )


def snapshot_training_table(
    spark: SparkSession,
    staging_dir: str,
    snapshot_dir: str,
    end_month: str = END_MONTH,
    look_back_days: int = LOOK_BACK_DAYS,
    version: str | None = None,
) -> DataFrame:
    """Build the training table from the staging partitions in the look-back period, and write a new snapshot version."""
    staged = read_staging(spark, staging_dir, end_month, look_back_days)
    return write_snapshot(
        build_training_table(*staged.distinct()), snapshot_dir, version
    )


def train_fare_model(
    spark: SparkSession,
    snapshot_dir: str,
    model_dir: str,
    features: Sequence[str] = MODEL_FEATURES,
    target: str = "fare",
    forest: ForestSettings = ForestSettings(),
    version: str | None = None,
) -> DataFrame:
    """Fit a forest on 80% of the latest training snapshot, and publish it with error metrics for the held-out 20%.

    Returns every row with its `split`, its `predicted_fare` and the percentiles of the absolute test error.
    """
    split_df = split_random(read_latest_snapshot(spark, snapshot_dir), 0.8, forest.seed)
    model = fit_forest(split_df.filter(TRAIN_FILTER), features, target, forest)
    predictions = model.predict(split_df, "predicted_fare").select(
        *TICKET, target, "split", "predicted_fare"
    )
    with publishing(spark, model_dir, version) as version_dir:
        error_metrics, _ = run_concurrently(
            spark,
            lambda: write_table(
                error_percentiles(
                    predictions.filter(TEST_FILTER), target, "predicted_fare"
                ),
                f"{version_dir}/errors",
            ),
            lambda: model.save(spark, version_dir),
        )
    return join_group_columns(predictions, error_metrics, [])


def build_snapshot_features(bookings: DataFrame, flights: DataFrame) -> DataFrame:
    """Build model features for each economy booking snapshot, deduplicating flights by latest departure time."""
    order_columns = ["leg_departure_date_time", "cabin_authorised_cap"]
    latest_flights = top_k(
        flights.dropna(subset=order_columns),
        [desc(name) for name in order_columns],
        1,
        DEPARTURE_KEYS,
    )
    snapshots = join_flights(aggregate_daily_loads(bookings), latest_flights)
    origin = when(direction_flag() == 1, HUB).otherwise(ISLAND)
    return with_flags(with_sale_features(snapshots.withColumn("startseg", origin)))


def score_booking_snapshots(
    spark: SparkSession, data_dir: str, model_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score every booking snapshot with the latest published fare model. Fails if none exists."""
    version = latest_version(spark, model_dir)
    model = Forest.load(spark, version_path(model_dir, version))
    staged = load_staged(spark, data_dir)
    predictions = model.predict(
        build_snapshot_features(staged.bookings, staged.flights), "predicted_fare"
    ).select(
        *SNAPSHOT_KEYS,
        *(
            "startseg",
            "total_sold_seats",
            "remain_seats",
            "remain_days",
            "minute_of_day",
            "predicted_fare",
        ),
        lit(version).alias("model_version"),
    )
    return write_table(
        predictions, f"{resolve_output_dir(spark, out_dir)}/fare_predictions"
    )


def fare_training_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    end_month: str = END_MONTH,
    look_back_days: int = LOOK_BACK_DAYS,
    version: str | None = None,
    staging_dir: str | None = None,
) -> DataFrame:
    """Write the fare model's training table for the look-back period as a new snapshot version.

    Reads the tables in `staging_dir`. If it is not given, the period is first backfilled from the raw tables.
    """
    output_root = resolve_output_dir(spark, out_dir)
    if staging_dir is None:
        staging_dir = f"{output_root}/backfill"
        backfill_staging(
            filter_look_back_period(
                load_staged(spark, data_dir), end_month, look_back_days
            ),
            staging_dir,
        )
    return snapshot_training_table(
        spark,
        staging_dir,
        f"{output_root}/fare_training",
        end_month,
        look_back_days,
        version,
    )


def fare_data_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    end_month: str = END_MONTH,
    look_back_days: int = LOOK_BACK_DAYS,
    version: str | None = None,
) -> DataFrame:
    """Write a versioned report of the rows retained and dropped at each stage of building the training table.

    `version` defaults to that of the latest training snapshot in `out_dir`, or a new one if none exists. A negative
    loss rate indicates join fan-out.
    """
    output_root = resolve_output_dir(spark, out_dir)
    staged = load_staged(spark, data_dir)
    with suppress(FileNotFoundError):
        version = version or latest_version(spark, f"{output_root}/fare_training")
    staged = staged._replace(
        coupons=filter_look_back_period(staged, end_month, look_back_days).coupons
    )
    coupons, bookings, flights = map_concurrently(spark, materialize, staged.distinct())
    coupon_bookings = join_bookings(coupons, bookings)
    tables = {
        "raw_coupons": read_table(spark, data_dir, "coupons"),
        **staged._asdict(),
        "distinct_coupons": coupons,
        "distinct_bookings": bookings,
        "distinct_flights": flights,
        "pairs": coupon_bookings,
        "triples": join_flights(coupon_bookings, flights),
        "complete": build_training_table(coupons, bookings, flights),
    }
    steps = {
        "coupon_filter": ("raw_coupons", "coupons"),
        "coupon_dedupe": ("coupons", "distinct_coupons"),
        "booking_dedupe": ("bookings", "distinct_bookings"),
        "flight_dedupe": ("flights", "distinct_flights"),
        "booking_join": ("distinct_coupons", "pairs"),
        "flight_join": ("pairs", "triples"),
        "drop_incomplete": ("triples", "complete"),
    }
    return write_snapshot(
        row_count_funnel(tables, steps), f"{output_root}/fare_data_report", version
    )


def fare_model_training(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    end_month: str = END_MONTH,
    look_back_days: int = LOOK_BACK_DAYS,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Write a training snapshot from the raw tables, then train and publish a model with `train_fare_model`."""
    output_root = resolve_output_dir(spark, out_dir)
    staged = filter_look_back_period(
        load_staged(spark, data_dir), end_month, look_back_days
    )
    write_snapshot(
        build_training_table(*staged.distinct()), f"{output_root}/fare_training"
    )
    return train_fare_model(
        spark,
        f"{output_root}/fare_training",
        f"{output_root}/fare_model",
        forest=forest,
    )


def fare_batch_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    end_month: str = END_MONTH,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train and publish a new fare model, then score every booking snapshot with the saved model."""
    output_root = resolve_output_dir(spark, out_dir)
    fare_model_training(spark, data_dir, output_root, end_month, forest=forest)
    return score_booking_snapshots(
        spark, data_dir, f"{output_root}/fare_model", output_root
    )
