"""Booking curves, and checks of the booking snapshots against capacities and tickets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    lit,
    max_by,
    struct,
    try_divide,
    unix_date,
)

from tablewright.functions.numbers import sum_or_zero
from tablewright.operators.joins import reconcile
from tablewright.operators.ranking import top_k
from tablewright.operators.series import Series, cumulative_to_delta
from tablewright.plans.airline.staging import (
    DEPARTURE_KEYS,
    ECONOMY_CABIN,
    SNAPSHOT_KEYS,
    cast_coupons,
)
from tablewright.sources.tables import read_table, read_tables

CABIN_KEYS = [*DEPARTURE_KEYS, "cabin_code"]
# Each curve has one row per capture date, so its window partition is bounded in size.
SEAT_CURVE_SERIES = Series(CABIN_KEYS, ["capture_date"])


def days_to_departure() -> Column:
    """Return the number of days from the capture date to departure."""
    return datediff("flight_departure_date", "capture_date")


def aggregate_daily_loads(bookings: DataFrame) -> DataFrame:
    """Deduplicate bookings and compute `total_sold_seats` per cabin and capture date across all fare classes."""
    snapshots = bookings.filter("cabin_code IS NOT NULL").distinct()
    return snapshots.groupBy(*CABIN_KEYS, "capture_date").agg(
        sum_or_zero("sold_seats").alias("total_sold_seats")
    )


def build_seat_curves(bookings: DataFrame) -> DataFrame:
    """Return daily loads with the seats sold since the previous snapshot (`sold`) and over the last two (`before_ss`)."""
    total_col = "total_sold_seats"
    curves = cumulative_to_delta(
        aggregate_daily_loads(bookings),
        SEAT_CURVE_SERIES,
        total_col,
        "sold",
        at_start=col(total_col),
    )
    return cumulative_to_delta(
        curves, SEAT_CURVE_SERIES, total_col, "before_ss", rows=2, at_start=lit(0)
    )


def booking_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seats sold per capture date for every departure and cabin. Cancellations can make sales negative."""
    return build_seat_curves(read_table(spark, data_dir, "bookings")).withColumn(
        "remain_days", days_to_departure()
    )


def flight_capacity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cabin's peak load with its maximum authorised capacity, and report the date it first peaked."""
    bookings, flights = read_tables(spark, data_dir, "bookings", "flights")
    peaks = (
        aggregate_daily_loads(bookings)
        .groupBy(*CABIN_KEYS)
        .agg(
            F.max("total_sold_seats").alias("peak_seats"),
            max_by(
                "capture_date", struct("total_sold_seats", -unix_date("capture_date"))
            ).alias("peak_date"),
        )
    )
    capacities = flights.groupBy(
        *DEPARTURE_KEYS, col("cabin_class").alias("cabin_code")
    ).agg(F.max("cabin_authorised_cap").alias("capacity"))
    return peaks.join(capacities, CABIN_KEYS, "left").withColumns(
        {
            "load_factor": try_divide("peak_seats", "capacity"),
            "overbooked": col("peak_seats") > col("capacity"),
        }
    )


def ticket_booking_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile distinct economy tickets per departure and issue date with the sales derived from booking snapshots."""
    coupons, bookings = read_tables(spark, data_dir, "coupons", "bookings")
    economy_coupons = coupons.filter(
        (col("cabinclass") == ECONOMY_CABIN) & col("flightno").isNotNull()
    )
    typed_coupons = cast_coupons(economy_coupons.distinct())
    ticket_counts = typed_coupons.groupBy(*SNAPSHOT_KEYS).agg(
        count("*").alias("tickets")
    )
    sales = (
        build_seat_curves(bookings.filter(col("cabin_code") == ECONOMY_CABIN))
        .filter("sold <> 0")
        .select(*SNAPSHOT_KEYS, "sold")
    )
    return reconcile(
        ticket_counts,
        sales,
        SNAPSHOT_KEYS,
        counts=("tickets", "sold"),
        sides=("tickets", "bookings"),
    )


def shortest_sales_windows(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the `k` flight numbers with the shortest sales windows, which indicate newly added flights."""
    coupons = cast_coupons(
        read_table(spark, data_dir, "coupons").filter("flightno IS NOT NULL")
    )
    sales_windows = coupons.groupBy("flight_number").agg(
        F.max(days_to_departure()).alias("remain_max")
    )
    return top_k(sales_windows, ["remain_max", "flight_number"], k).select(
        "rank", "flight_number", "remain_max"
    )
