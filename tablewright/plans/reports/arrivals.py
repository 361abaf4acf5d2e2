"""Incremental ingestion of vehicle reports into the sales table and a data quality log.

The landing directory holds Parquet files of report cells. A report must not be split across files.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_and,
    coalesce,
    collect_set,
    count,
    count_if,
    sort_array,
)

from tablewright.operators.reshape import union_all
from tablewright.operators.sheets import FILE_COLUMN
from tablewright.plans.reports.paths import filter_by_kind, with_path_columns
from tablewright.plans.reports.vehicles import (
    NAME_COLUMNS,
    get_latest_accepted_rows,
    domestic_rows,
    import_rows,
    count_unknown_names,
)
from tablewright.runtime import (
    run_concurrently,
    map_concurrently,
    materialize,
    resolve_output_dir,
)
from tablewright.sources.sinks import read_parquet_or_empty
from tablewright.sources.tables import SCHEMAS, read_table
from tablewright.streaming.arrivals import (
    read_parquet_stream,
    await_queries,
    handle_new_files,
)
from tablewright.streaming.slices import append_batch, upsert_by_key

LOADERS = {"domestic": domestic_rows, "import": import_rows}

_SALES_SCHEMA = (
    "territory string, year int, month int, row_no int, import_or_domestic string, company string, brand string, "
    "model string, qty bigint, file_path string"
)
_LOG_SCHEMA = (
    "file_path string, kind string, n_cells bigint, kept_rows bigint, unknown_model_rows bigint, "
    "unknown_names array<string>, accepted boolean"
)


def apply_domestic_reports(
    cells: DataFrame, lookups: DataFrame, out_dir: str, batch: int
) -> None:
    """Upsert valid domestic reports into the sales table by territory and month, unless the stored version is newer."""
    report_rows = domestic_rows(cells, lookups)
    sales = get_latest_accepted_rows(report_rows).selectExpr(
        "territory",
        "year",
        "month",
        "row_no",
        "'Domestic' AS import_or_domestic",
        *NAME_COLUMNS,
        "domestic AS qty",
        FILE_COLUMN,
    )
    partition_cols = ["import_or_domestic", "year", "month"]
    run_concurrently(
        cells.sparkSession,
        lambda: upsert_by_key(
            sales,
            f"{out_dir}/vehicle_sales",
            partition_cols,
            [*partition_cols, "territory"],
            version=FILE_COLUMN,
        ),
        lambda: append_batch(
            count_unknown_names(report_rows),
            f"{out_dir}/quarantine/vehicle_sales",
            batch,
            [FILE_COLUMN],
        ),
    )


def log_report_quality(
    cells: DataFrame, lookups: DataFrame, out_dir: str, batch: int
) -> None:
    """Log each vehicle report's row counts, validation result and unknown names. Each file is logged only once."""
    spark = cells.sparkSession
    report_dfs = map_concurrently(
        spark,
        lambda loader: loader(cells, lookups).select(
            FILE_COLUMN, "unknown", "accepted"
        ),
        LOADERS.values(),
    )
    report_rows = union_all(*report_dfs)
    unknown_names = count_unknown_names(report_rows)

    cell_counts = (
        union_all(*[filter_by_kind(cells, kind) for kind in LOADERS])
        .groupBy(FILE_COLUMN)
        .agg(count("cell").alias("n_cells"))
    )
    row_stats = report_rows.groupBy(FILE_COLUMN).agg(
        count("*").alias("kept_rows"),
        count_if(array_contains("unknown.field", "model")).alias("unknown_model_rows"),
        bool_and("accepted").alias("accepted"),
    )
    unknown_by_file = unknown_names.groupBy(FILE_COLUMN).agg(
        sort_array(collect_set("name")).alias("unknown_names")
    )
    log_df = (
        with_path_columns(cell_counts, "kind")
        .join(row_stats, FILE_COLUMN, "left")
        .join(unknown_by_file, FILE_COLUMN, "left")
        .fillna(0)
        .fillna(True)
    )
    log_df = log_df.withColumn("unknown_names", coalesce("unknown_names", array()))
    run_concurrently(
        spark,
        lambda: append_batch(log_df, f"{out_dir}/report_log", batch, [FILE_COLUMN]),
        lambda: append_batch(
            unknown_names, f"{out_dir}/report_unknown_names", batch, [FILE_COLUMN]
        ),
    )


def _stream_reports(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    out_dir: str,
    files_per_batch: int | None,
    handle: Callable[[DataFrame, DataFrame, str, int], None],
    progress: str,
) -> None:
    def handle_batch(cells: DataFrame, batch: int) -> None:
        # Reload the lookup tables for each micro-batch so that corrections apply to subsequent files.
        handle(
            materialize(cells),
            read_table(cells.sparkSession, data_dir, "lookups"),
            out_dir,
            batch,
        )

    stream_df = read_parquet_stream(
        spark, landing_dir, SCHEMAS["report_cells"], files_per_batch
    )
    await_queries(
        handle_new_files(stream_df, handle_batch, f"{out_dir}/progress/{progress}")
    )


def ingest_vehicle_sales(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest the domestic reports that have arrived since the last run and return the current sales table."""
    output_dir = resolve_output_dir(spark, out_dir)
    _stream_reports(
        spark,
        landing_dir,
        data_dir,
        output_dir,
        files_per_batch,
        apply_domestic_reports,
        "vehicle_sales",
    )
    return read_parquet_or_empty(spark, f"{output_dir}/vehicle_sales", _SALES_SCHEMA)


def ingest_report_quality(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Log quality metrics for the vehicle reports that have arrived since the last run and return the full log."""
    output_dir = resolve_output_dir(spark, out_dir)
    _stream_reports(
        spark,
        landing_dir,
        data_dir,
        output_dir,
        files_per_batch,
        log_report_quality,
        "report_log",
    )
    return read_parquet_or_empty(spark, f"{output_dir}/report_log", _LOG_SCHEMA)
