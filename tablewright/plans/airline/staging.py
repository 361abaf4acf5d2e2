"""Partition bulk exports and stage the economy coupons, bookings and flights used by all fare jobs."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnan, lit, make_date, struct, trunc, when
from pyspark.sql.types import DoubleType, StringType

from tablewright.functions.dates import parse_dates
from tablewright.functions.logic import any_of
from tablewright.functions.numbers import finite_or_null
from tablewright.functions.text import empty_to_null
from tablewright.operators.reshape import (
    select_columns,
    union_all,
    with_column_evaluated_once,
)
from tablewright.runtime import (
    collect_bounded,
    run_concurrently,
    map_concurrently,
    materialize_table,
    resolve_output_dir,
)
from tablewright.sources.bulk_csv import read_bulk_csv
from tablewright.sources.files import extract_path_columns, read_trailing_partitions
from tablewright.sources.sinks import (
    DATE_PARTS,
    read_parquet_or_empty,
    with_date_parts,
    write_csv,
    write_date_partitions,
)
from tablewright.sources.tables import (
    SCHEMAS,
    get_lookup_table,
    read_table,
    read_tables,
)
from tablewright.streaming.arrivals import (
    read_csv_stream,
    await_queries,
    ingest_new_files,
)

ECONOMY_CABIN = "Y"
MAX_FARE_CLASSES = 100_000
DEPARTURE_KEYS = ["flight_number", "flight_departure_date"]
SNAPSHOT_KEYS = [*DEPARTURE_KEYS, "capture_date"]

# Maps coupon export column names to their equivalents in the bookings schema.
COUPON_COLUMN_MAPPING = {
    "flightno": "flight_number",
    "flightdate": "flight_departure_date",
    "issuedate": "capture_date",
    "carrier": "airline_code",
    "bookingclass": "fare_class",
    "cabinclass": "cabin_code",
}
STAGED_COUPON_SCHEMA = (
    "ticketno string, flight_number bigint, flight_departure_date date, capture_date date, airline_code string, "
    "fare_class string, cabin_code string, startseg string, fare double, discountcode string"
)
_COUPON_DATE_COLUMNS = ["flightdate", "issuedate"]
_SOURCE_MONTH_PATTERN = (
    r"/(?:year=)?([0-9]{4})/(?:month=)?([0-9]{1,2})/(?:(?:day=)?[0-9]{1,2}/)?[^/]+\z"
)


class Dataset(NamedTuple):
    """An export type: its file name token, raw table, partition date column and partition grain."""

    name: str
    table: str
    date: str
    grain: str

    @property
    def staged_date(self) -> str:
        """The name of the partition date column after staging."""
        return COUPON_COLUMN_MAPPING.get(self.date, self.date)


DATASETS = (
    Dataset("coupon", "coupons", "issuedate", "month"),
    Dataset("booking", "bookings", "capture_date", "month"),
    Dataset("flight", "flights", "flight_departure_date", "day"),
)


class Staged(NamedTuple):
    """The economy rows of the three datasets, with standardized types and column names."""

    coupons: DataFrame
    bookings: DataFrame
    flights: DataFrame

    def distinct(self) -> "Staged":
        """Return the staged tables with duplicate rows removed."""
        return Staged(*(df.distinct() for df in self))


def cast_coupons(coupons: DataFrame) -> DataFrame:
    """Cast and rename coupon columns, dropping rows with invalid dates. Empty strings and non-finite fares become null."""
    cleaned_columns = {
        name: empty_to_null(name) for name in select_columns(coupons, types=StringType)
    }
    cleaned_columns |= {name: col("_dates")[name] for name in _COUPON_DATE_COLUMNS} | {
        "fare": finite_or_null("fare")
    }
    parsed_df = with_column_evaluated_once(
        coupons,
        "_dates",
        struct(*[parse_dates(name).alias(name) for name in _COUPON_DATE_COLUMNS]),
    )
    return (
        parsed_df.withColumns(cleaned_columns)
        .drop("_dates")
        .dropna(subset=_COUPON_DATE_COLUMNS)
        .withColumnsRenamed(COUPON_COLUMN_MAPPING)
    )


def build_staging_tables(
    coupons: DataFrame, bookings: DataFrame, flights: DataFrame, lookups: DataFrame
) -> Staged:
    """Filter each dataset to the economy cabin, and coupons to regular fare classes. Supports streaming DataFrames."""
    fare_classes_df = (
        get_lookup_table(lookups, "fare_class")
        .filter("class_group = 'economic'")
        .select("class_value")
        .distinct()
    )
    fare_classes = [
        row.class_value
        for row in collect_bounded(fare_classes_df, MAX_FARE_CLASSES, "fare classes")
    ]
    return Staged(
        cast_coupons(
            coupons.filter(
                (col("cabinclass") == ECONOMY_CABIN)
                & col("bookingclass").isin(fare_classes)
            )
        ),
        bookings.filter(col("cabin_code") == ECONOMY_CABIN),
        flights.filter(col("cabin_class") == ECONOMY_CABIN),
    )


def load_staged(spark: SparkSession, data_dir: str) -> Staged:
    """Build the staging tables from the raw tables without writing them."""
    return build_staging_tables(
        *read_tables(spark, data_dir, "coupons", "bookings", "flights", "lookups")
    )


def backfill_staging(staged: Staged, staging_dir: str) -> None:
    """Backfill the staging tables. Flights are also partitioned by month, as daily partitions would create many small files."""

    def write_dataset(entry: tuple[Dataset, DataFrame]) -> None:
        dataset, df = entry
        write_date_partitions(df, f"{staging_dir}/{dataset.name}", dataset.staged_date)

    map_concurrently(staged.coupons.sparkSession, write_dataset, zip(DATASETS, staged))


def read_staging(
    spark: SparkSession, staging_dir: str, end_month: str, look_back_days: int
) -> Staged:
    """Read staged coupons and bookings captured in the trailing months, and flights spanning the coupons' departure months."""
    coupons = read_trailing_partitions(
        spark, f"{staging_dir}/coupon", STAGED_COUPON_SCHEMA, end_month, look_back_days
    )
    start_date, end_date = coupons.agg(
        trunc(F.min("flight_departure_date"), "month"), F.max("flight_departure_date")
    ).first()
    flights = read_parquet_or_empty(
        spark, f"{staging_dir}/flight", f"{SCHEMAS['flights']}, year int, month int"
    )
    return Staged(
        coupons,
        read_trailing_partitions(
            spark,
            f"{staging_dir}/booking",
            SCHEMAS["bookings"],
            end_month,
            look_back_days,
        ),
        flights.filter(
            make_date("year", "month", lit(1)).between(start_date, end_date)
        ).drop("year", "month"),
    )


def ingest_airline_files(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally ingest CSV files added since the last run, and return the staged coupons.

    Files land as `<coupon|booking|flight>/<year>/<month>/<name>`; the path's year and month are added to each row
    as `source_year` and `source_month`. Under `staging/`, coupons and bookings are partitioned by capture month and
    flights by departure day. Coupons with invalid dates are written to `quarantine/`. Lookups are read from `data_dir`.
    """
    output_root = resolve_output_dir(spark, out_dir)
    source_columns = extract_path_columns(
        "_metadata.file_path",
        _SOURCE_MONTH_PATTERN,
        {"source_year": "int", "source_month": "int"},
    )

    def read_landing_stream(dataset: Dataset) -> DataFrame:
        stream_df = read_csv_stream(
            spark,
            f"{landing_dir}/{dataset.name}",
            SCHEMAS[dataset.table],
            files_per_batch,
        )
        return stream_df.withColumns(source_columns)

    coupons, bookings, flights = map(read_landing_stream, DATASETS)
    staged = build_staging_tables(
        coupons, bookings, flights, read_table(spark, data_dir, "lookups")
    )
    rejected_df = coupons.filter(
        any_of(parse_dates(name).isNull() for name in _COUPON_DATE_COLUMNS)
    )
    queries = [
        ingest_new_files(
            rejected_df,
            f"{output_root}/quarantine/arriving_coupons",
            f"{output_root}/progress/quarantine",
        )
    ]
    for dataset, df in zip(DATASETS, staged):
        output_df = with_date_parts(df, dataset.staged_date, dataset.grain)
        table_path = f"{output_root}/staging/{dataset.name}"
        checkpoint_path = f"{output_root}/progress/{dataset.name}"
        queries.append(
            ingest_new_files(
                output_df, table_path, checkpoint_path, DATE_PARTS[dataset.grain]
            )
        )
    await_queries(*queries)
    return read_parquet_or_empty(
        spark, f"{output_root}/staging/coupon", STAGED_COUPON_SCHEMA
    )


def split_airline_archive(
    spark: SparkSession, export_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate bulk CSV exports and write them as CSV partitioned by month, or by day for flights.

    Files are matched by the dataset name in the file name. Rows without a valid date are written to `quarantine/`.
    Returns `rows_in` and `rows_out` per partition; quarantined rows are reported under a null year.
    """
    output_root = resolve_output_dir(spark, out_dir)

    def archive_dataset(dataset: Dataset) -> DataFrame:
        raw_df = read_bulk_csv(
            spark, export_dir, SCHEMAS[dataset.table], tokens=[dataset.name]
        )
        cleaned_columns = {
            name: empty_to_null(name)
            for name in select_columns(raw_df, types=StringType)
        }
        cleaned_columns |= {
            name: when(~isnan(name), col(name))
            for name in select_columns(raw_df, types=DoubleType)
        }
        deduplicated_df = (
            raw_df.withColumns(cleaned_columns)
            .groupBy(*raw_df.columns)
            .agg(count("*").alias("_copies"))
        )
        output_df = materialize_table(
            with_date_parts(deduplicated_df, parse_dates(dataset.date), dataset.grain)
        )
        partition_columns = DATE_PARTS[dataset.grain]
        valid_df = output_df.filter("year IS NOT NULL")
        rejected_df = output_df.filter("year IS NULL")
        run_concurrently(
            spark,
            lambda: write_csv(
                valid_df.drop("_copies"),
                f"{output_root}/archive/{dataset.name}",
                partition_columns,
            ),
            lambda: write_csv(
                rejected_df.select(raw_df.columns),
                f"{output_root}/quarantine/undated_{dataset.table}",
            ),
        )
        return output_df.groupBy(
            lit(dataset.name).alias("dataset"), *partition_columns
        ).agg(F.sum("_copies").alias("rows_in"), count("*").alias("rows_out"))

    report = union_all(*map_concurrently(spark, archive_dataset, DATASETS))
    return report.select("dataset", *DATE_PARTS["day"], "rows_in", "rows_out")
