"""List fare restoration, the fare analysis table and its summaries."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    month,
    sort_array,
    try_divide,
    when,
    year,
    zeroifnull,
)

from tablewright.functions.dates import calendar_features
from tablewright.functions.logic import label_by_priority
from tablewright.functions.numbers import numeric_buckets, sum_or_zero
from tablewright.operators.calendars import flag_in_intervals
from tablewright.operators.joins import join_group_columns
from tablewright.operators.profiling import is_outside_fences, iqr_fences
from tablewright.operators.quantiles import (
    QUARTILES,
    quantiles_from_counts,
    value_counts,
)
from tablewright.operators.ranking import deduplicate_by_key
from tablewright.plans.airline.sales import (
    HUB,
    ISLAND,
    build_enriched_sales,
    direction_flag,
)
from tablewright.plans.airline.staging import SNAPSHOT_KEYS, Staged, load_staged
from tablewright.runtime import materialize, resolve_output_dir
from tablewright.sources.files import exists
from tablewright.sources.sinks import write_table
from tablewright.sources.tables import get_lookup_table, read_table

# Percentage discounts apply only to the full fare class. Children get a fixed rebate, except in four classes.
FULL_FARE_CLASS = "Y"
CHILD_CODE = "CH"
CHILD_REBATE = 5_000
CLASSES_WITHOUT_CHILD_REBATE = ("A", "B", "D", "E")

NOON_MINUTES = 720
TICKET = ["ticketno", *SNAPSHOT_KEYS]
ANALYSIS_COLUMNS = [
    *TICKET,
    *("startseg", "year", "month", "fix_fare"),
    *(
        "sold_seats",
        "available_seats",
        "total_sold_seats",
        "before_ss",
        "remain_seats",
        "remain_days",
    ),
    *(
        "departure_hour",
        "departure_minute",
        "minute_of_day",
        "departureweekday",
        "issueweekday",
    ),
    *("peak", "weekend", "premium", "fare_basis"),
]


def _get_latest_rules(
    lookups: DataFrame, table_name: str, keys: list[str]
) -> DataFrame:
    return deduplicate_by_key(
        get_lookup_table(lookups, table_name).dropna(subset=keys), keys, "entry_id"
    ).drop("entry_id")


def restore_list_fares(coupons: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add `peak`, the discount `rate` and the list fare `fix_fare` to staged coupons; drop null or zero list fares."""
    rule_keys = ["year", "discountcode"]
    departure_col = "flight_departure_date"
    tickets = flag_in_intervals(
        coupons,
        departure_col,
        get_lookup_table(lookups, "season"),
        "peak_season_s",
        "peak_season_e",
        "peak",
    )
    tickets = tickets.withColumn("year", year(departure_col))
    tickets = join_group_columns(
        tickets, _get_latest_rules(lookups, "discount", rule_keys), rule_keys, "left"
    )

    rate = zeroifnull(
        when(col("peak") == 1, col("peak_season")).otherwise(col("low_season"))
    )
    undiscounted = try_divide(
        "fare", when(col("fare_class") == FULL_FARE_CLASS, 1 - rate).otherwise(1)
    )
    has_rebate = (col("discountcode") == CHILD_CODE) & ~col("fare_class").isin(
        *CLASSES_WITHOUT_CHILD_REBATE
    )
    list_fare = undiscounted + when(has_rebate, CHILD_REBATE).otherwise(0)
    restored = tickets.select(
        *coupons.columns, "peak", rate.alias("rate"), list_fare.alias("fix_fare")
    )
    return restored.filter("fix_fare <> 0")


def apply_time_rules(sales: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add `weekend` and `premium` from the rule for the year, origin and weekday; drop sales with no matching rule.

    Under a half-day rule, the premium applies to hub departures before noon and island departures from noon on.
    """
    rule_keys = ["year", "startseg", "departureweekday"]
    outside_premium_hours = col("startseg") == when(
        col("minute_of_day") < NOON_MINUTES, ISLAND
    ).otherwise(HUB)
    premium = when(col("option").isNotNull() & outside_premium_hours, 0).otherwise(
        col("premium")
    )
    joined = join_group_columns(
        sales, _get_latest_rules(lookups, "premium_rule", rule_keys), rule_keys
    )
    return joined.withColumn("premium", premium).drop("option")


def build_analysis_table(staged: Staged, lookups: DataFrame) -> DataFrame:
    """Build list fare, seat counts, lead time and fare basis per ticket, booking and flight; drop rows with nulls."""
    coupons, bookings, flights = staged.distinct()
    sales = build_enriched_sales(
        restore_list_fares(coupons, lookups), bookings, flights
    )
    sales = apply_time_rules(
        sales.withColumns(
            calendar_features("flight_departure_date", ["year", "month"])
        ),
        lookups,
    )
    fare_basis = label_by_priority(
        {name: col(name) == 1 for name in ("peak", "premium", "weekend")}, "weekday"
    )
    return sales.withColumn("fare_basis", fare_basis).select(ANALYSIS_COLUMNS).dropna()


def _build_from_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_analysis_table(
        load_staged(spark, data_dir), read_table(spark, data_dir, "lookups")
    )


def load_analysis_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the output of `fare_analysis_table` from `data_dir` if present; otherwise build it from the raw tables."""
    path = f"{data_dir}/fare_analysis"
    return (
        spark.read.parquet(path)
        if exists(spark, f"{path}/_SUCCESS")
        else _build_from_raw_tables(spark, data_dir)
    )


def list_fare_restoration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct economy ticket with its list fare, restored by reversing seasonal and child discounts."""
    tickets = restore_list_fares(
        load_staged(spark, data_dir).coupons.distinct(),
        read_table(spark, data_dir, "lookups"),
    )
    return tickets.select(
        *TICKET,
        "airline_code",
        "fare_class",
        "startseg",
        "discountcode",
        "fare",
        "peak",
        "rate",
        "fix_fare",
    )


def fare_analysis_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the table of list fares with seat counts, lead time, peak days and weekend premiums."""
    return write_table(
        _build_from_raw_tables(spark, data_dir),
        f"{resolve_output_dir(spark, out_dir)}/fare_analysis",
    )


def fare_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of list fares and seats sold by year, month, origin and fare basis. Null dimensions mark subtotals."""
    dimensions = ["year", "month", "startseg", "fare_basis"]
    grouping_sets = [
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    # Pre-aggregate by fare, so the 16 grouping sets expand the counts instead of the ticket rows.
    fare_counts = value_counts(
        load_analysis_table(spark, data_dir),
        [*dimensions, "fix_fare"],
        seats=F.sum("total_sold_seats"),
    )
    cube = fare_counts.groupingSets(
        [[*subset, "fix_fare"] for subset in grouping_sets], *dimensions, "fix_fare"
    ).agg(F.sum("n").alias("n"), F.sum("seats").alias("seats"))
    summary = quantiles_from_counts(
        materialize(cube),
        "fix_fare",
        {"median_fare": 0.5},
        dimensions,
        tickets=F.sum("n"),
        mean_fare=F.sum(col("fix_fare") * col("n")) / F.sum("n"),
        min_fare=F.min("fix_fare"),
        max_fare=F.max("fix_fare"),
        mean_sold_seats=F.sum("seats") / F.sum("n"),
    )
    return summary.select(
        *dimensions,
        "tickets",
        "mean_fare",
        "median_fare",
        "min_fare",
        "max_fare",
        "mean_sold_seats",
    )


def fare_outliers(
    spark: SparkSession, data_dir: str, band_width: int = 1_000
) -> DataFrame:
    """Summarise list fares on or outside the IQR fences per departure month and direction, with their price bands."""
    group_keys = ["month", "direction"]
    tickets = list_fare_restoration(spark, data_dir).filter("flight_number IS NOT NULL")
    tickets = tickets.withColumns(
        {"month": month("flight_departure_date"), "direction": direction_flag()}
    )
    fare_counts = materialize(value_counts(tickets, [*group_keys, "fix_fare"]))
    fences = quantiles_from_counts(
        fare_counts, "fix_fare", QUARTILES, group_keys, tickets=F.sum("n")
    ).withColumns(iqr_fences())

    is_outlier = is_outside_fences("fix_fare", inclusive=True, tolerance=1e-6)
    outlier_count = sum_or_zero(when(is_outlier, col("n")))
    bands = collect_set(
        when(is_outlier, numeric_buckets(F.round("fix_fare", 6), band_width))
    )
    return (
        join_group_columns(fare_counts, fences, group_keys)
        .groupBy(*group_keys, "tickets", *QUARTILES, *iqr_fences())
        .agg(
            outlier_count.alias("outliers"),
            (outlier_count / col("tickets")).alias("outlier_share"),
            sort_array(bands).alias("outlier_bands"),
        )
    )
