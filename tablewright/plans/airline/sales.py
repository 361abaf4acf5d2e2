"""Enrich tickets with flight details and the booking snapshot from their issue date."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    hour,
    isnull,
    lit,
    minute,
    pmod,
    weekday,
)

from tablewright.functions.dates import minute_of_day
from tablewright.models.encoding import one_hot_column_name, one_hot
from tablewright.operators.calendars import resample
from tablewright.operators.joins import (
    join_group_columns,
    distinct_keys,
    inner_join,
    natural_right_join,
)
from tablewright.plans.airline.seats import days_to_departure, build_seat_curves
from tablewright.plans.airline.staging import DEPARTURE_KEYS, SNAPSHOT_KEYS, load_staged

# Odd flight numbers depart from the hub, even ones from the island.
HUB, ISLAND = "HUB", "ISL"
FARE_CLASS_SNAPSHOT_KEYS = [*SNAPSHOT_KEYS, "airline_code", "fare_class"]

_CATEGORY_LEVELS = {
    "startseg": (HUB, ISLAND),
    "departureweekday": range(7),
    "issueweekday": range(7),
}
FLAG_COLUMNS = [
    one_hot_column_name(col, level).lower()
    for col, levels in _CATEGORY_LEVELS.items()
    for level in levels
]
WEEKDAY_FLAG_COLUMNS = [name for name in FLAG_COLUMNS if "weekday" in name]


def direction_flag() -> Column:
    """Return 1 for flights from the hub and 0 for flights from the island."""
    return pmod("flight_number", lit(2)).cast("int")


def join_bookings(tickets: DataFrame, bookings: DataFrame) -> DataFrame:
    """Inner join each ticket to every booking snapshot for its fare class and issue date."""
    snapshots = bookings.select(
        *FARE_CLASS_SNAPSHOT_KEYS, "sold_seats", "available_seats"
    )
    return inner_join(tickets, snapshots, FARE_CLASS_SNAPSHOT_KEYS)


def join_flights(df: DataFrame, flights: DataFrame) -> DataFrame:
    """Inner join each row to every matching flight record, adding capacity and departure time."""
    return inner_join(
        df,
        flights.select(
            *DEPARTURE_KEYS, "cabin_authorised_cap", "leg_departure_date_time"
        ),
        DEPARTURE_KEYS,
    )


def with_sale_features(df: DataFrame) -> DataFrame:
    """Add remaining seats, days to departure, and sale and departure time features. Shared by training and scoring."""
    departure_col = "leg_departure_date_time"
    return df.withColumns(
        {
            "remain_seats": F.col("cabin_authorised_cap") - F.col("total_sold_seats"),
            "remain_days": days_to_departure(),
            "departure_hour": hour(departure_col),
            "departure_minute": minute(departure_col),
            "minute_of_day": minute_of_day(departure_col),
            "departureweekday": weekday(departure_col),
            "issueweekday": weekday("capture_date"),
        }
    )


def with_flags(df: DataFrame) -> DataFrame:
    """One-hot encode the origin, departure weekday and issue weekday as `FLAG_COLUMNS`."""
    return df.withColumns(
        {name.lower(): flag for name, flag in one_hot(_CATEGORY_LEVELS).items()}
    )


def build_enriched_sales(
    tickets: DataFrame, bookings: DataFrame, flights: DataFrame
) -> DataFrame:
    """Join deduplicated economy tickets, bookings and flights, and add the cabin load and sale features."""
    loads = build_seat_curves(bookings).select(
        *SNAPSHOT_KEYS, "total_sold_seats", "before_ss"
    )
    return with_sale_features(
        join_group_columns(
            join_flights(join_bookings(tickets, bookings), flights),
            loads,
            SNAPSHOT_KEYS,
        )
    )


def unmatched_ticket_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct economy tickets per departure month, and those with no matching booking snapshot or flight.

    The unmatched tickets are dropped by the inner joins that build the fare tables.
    """
    coupons, bookings, flights = load_staged(spark, data_dir)
    booking_keys = distinct_keys(bookings, FARE_CLASS_SNAPSHOT_KEYS).withColumn(
        "booking", lit(True)
    )
    flight_keys = distinct_keys(flights, DEPARTURE_KEYS).withColumn("flight", lit(True))
    tickets = natural_right_join(
        flight_keys, natural_right_join(booking_keys, coupons.distinct())
    )
    return resample(
        tickets,
        [],
        "flight_departure_date",
        "M",
        period="month_start",
        tickets=count("*"),
        without_booking=count_if(isnull("booking")),
        without_flight=count_if(isnull("flight")),
        lost=count_if(isnull("booking") | isnull("flight")),
    )
