"""Data quality checks and profiling for the raw price deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, weekday

from tablewright.functions.logic import label_by_priority, alias_columns
from tablewright.functions.numbers import finite_or_null, row_mean, row_sum
from tablewright.operators.calendars import flag_holidays, find_missing_dates
from tablewright.operators.correlation import correlation_matrix
from tablewright.operators.profiling import (
    find_mismatched_totals,
    histogram,
    null_profile,
    summary_stats,
)
from tablewright.operators.reshape import melt, unpivot_by_entity
from tablewright.sources.tables import (
    PRICE_MEASURES,
    get_lookup_table,
    read_table,
    read_tables,
)

PRICE_COLUMNS = [measure for measure in PRICE_MEASURES if measure.startswith("price_")]
# Maps each published aggregate to its component markets or regions.
COMPONENTS = {"north": ("n1", "n2"), "south": ("s1", "s2"), "total": ("north", "south")}


def price_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing and zero values of every measure, overall and by grade, weekday and holiday."""
    prices, lookups = read_tables(spark, data_dir, "market_prices", "lookups")
    day_type = label_by_priority(
        {"holiday": col("is_holiday"), "non-holiday": col("trade_date").isNotNull()}
    )
    enriched = flag_holidays(
        prices, "trade_date", get_lookup_table(lookups, "holiday")
    ).withColumns(
        {"weekday": weekday("trade_date").cast("string"), "holiday": day_type}
    )
    # Aggregate once by all dimensions, then roll those counts up to each dimension.
    dimensions = ["grade", "weekday", "holiday"]
    count_cols = ["n_rows", "n_missing", "n_zero"]
    segments = {"all": {"segment": lit("all")}} | {
        dimension: {"segment": dimension} for dimension in dimensions
    }
    base_counts = null_profile(enriched, PRICE_MEASURES, dimensions, "measure")
    profile = unpivot_by_entity(
        base_counts, "dimension", segments, ["measure", *count_cols]
    )
    profile = profile.groupBy("measure", "dimension", "segment").agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )
    return profile.selectExpr(
        "*", "n_missing / n_rows AS missing_rate", "n_zero / n_rows AS zero_rate"
    )


def price_missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates for which a board has no rows, with their weekday and a holiday flag."""
    prices, lookups = read_tables(spark, data_dir, "market_prices", "lookups")
    gaps = find_missing_dates(prices, ["board_id"], "trade_date").withColumn(
        "weekday", weekday("missing_date")
    )
    return flag_holidays(gaps, "missing_date", get_lookup_table(lookups, "holiday"))


def price_totals_check(
    spark: SparkSession, data_dir: str, tolerance: float = 0.5
) -> DataFrame:
    """Find published aggregates that differ from the mean (prices) or sum (head counts) of their components."""
    prices = read_table(spark, data_dir, "market_prices").distinct()
    expected = {
        f"{prefix}_{region}": agg_func(
            [f"{prefix}_{component}" for component in components]
        )
        for prefix, agg_func in (("price", row_mean), ("heads", row_sum))
        for region, components in COMPONENTS.items()
    }
    prices = prices.withColumns(
        {measure: finite_or_null(measure) for measure in PRICE_MEASURES}
    )
    return find_mismatched_totals(
        prices, ["board_id", "source_file", "trade_date", "grade"], expected, tolerance
    )


def price_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Compute an equal-width histogram of `price_total` per grade across all deliveries."""
    prices = read_table(spark, data_dir, "market_prices").filter("grade IS NOT NULL")
    return histogram(
        prices.withColumn("price", finite_or_null("price_total")),
        "price",
        bins,
        ["grade"],
    )


def _load_finite_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_prices").select(
        "grade", *[finite_or_null(name).alias(name) for name in PRICE_COLUMNS]
    )


def price_grade_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for every price column per grade, to help decide which grades to forecast."""
    prices = melt(
        _load_finite_prices(spark, data_dir).filter("grade IS NOT NULL"),
        ["grade"],
        PRICE_COLUMNS,
        "measure",
    )
    stat_aliases = {
        f"{stat}_price": stat for stat in ("min", "max", "mean", "median", "std")
    }
    statistics = summary_stats(prices, "value", ["grade", "measure"])
    return statistics.select(
        "grade", "measure", "n_values", *alias_columns(stat_aliases)
    )


def price_market_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the overall, regional and market prices to check whether the overall price is a proxy for the rest."""
    return correlation_matrix(_load_finite_prices(spark, data_dir), PRICE_COLUMNS)
