"""Table sinks. Writes are idempotent: they overwrite previous output and refuse to overwrite anything else."""

import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit
from pyspark.sql.types import StructType

from tablewright.functions.dates import calendar_features
from tablewright.functions.logic import is_true, quoted
from tablewright.runtime import (
    collect_bounded,
    estimate_size_bytes,
    create_local_df,
    materialize,
)
from tablewright.sources.files import (
    CSV_DIALECT,
    exists,
    get_file_system,
    hadoop_path,
    list_names,
    touch,
)

DATE_PARTS = {"month": ("year", "month"), "day": ("year", "month", "day")}
MAX_REWRITTEN_PARTITIONS = 100_000
SMALL_WRITE_BYTES = 4 * 2**20

_WRITTEN, _SWAPPED = "_WRITTEN", "_SWAPPED"
_SPARK_OUTPUT = re.compile(r"\.?part-|_temporary$|\.spark-staging-|\w+=")


def _require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if the path's contents do not look like Spark output, so that a mistyped path does not cause data loss."""
    if not exists(spark, f"{path}/_SUCCESS"):
        unexpected_names = [
            name for name in list_names(spark, path) if not _SPARK_OUTPUT.match(name)
        ]
        if unexpected_names:
            raise FileExistsError(
                f"{path} holds {unexpected_names[0]}, which is not part of an earlier output."
            )


def _repartition_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Repartition by the partition columns to avoid writing many small files.

    Large writes are rebalanced, which also splits skewed partitions across tasks. Rebalancing would coalesce a
    small write into a single task, where creating partition directories sequentially becomes the bottleneck.
    """
    if estimate_size_bytes(df) <= SMALL_WRITE_BYTES:
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, *partition_by
        )
    return df.hint("rebalance", *partition_by)


def _build_writer(
    df: DataFrame, path: str, partition_by: Sequence[str], few_folders: bool = False
) -> DataFrameWriter:
    _require_replaceable(df.sparkSession, path)
    if partition_by and not few_folders:
        df = _repartition_for_write(df, partition_by)
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
    )


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read a Parquet table with columns in schema order, or return an empty DataFrame if it does not exist."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not exists(spark, path):
        return create_local_df(spark, [], struct_type).limit(0)
    return (
        spark.read.schema(struct_type)
        .parquet(path)
        .select(*map(quoted, struct_type.names))
    )


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    few_folders: bool = False,
) -> DataFrame:
    """Overwrite a Parquet table with `df` and return the written table.

    Set `few_folders` to skip the shuffle when there are few partitions (e.g. one per split); each task writes to all.
    """
    _build_writer(df, path, partition_by, few_folders).parquet(path)
    return read_parquet_or_empty(df.sparkSession, path, df.schema)


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> None:
    """Write UTF-8 CSV with a header and optional `compression`, such as gzip. It round-trips through `read_csv`."""
    timestamp_format = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    _build_writer(df, path, partition_by).options(
        **CSV_DIALECT, timestampNTZFormat=timestamp_format
    ).csv(path, compression=compression)


def write_jsonl(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write one JSON object per line."""
    _build_writer(df, path, partition_by).json(path)


def write_text(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write the single non-partition column as lines of text."""
    _build_writer(df, path, partition_by).text(path)


def with_date_parts(df: DataFrame, date: Column | str, grain: str) -> DataFrame:
    """Add the date partition columns `year` and `month`, plus `day` when the grain is `day`."""
    return df.withColumns(calendar_features(date, DATE_PARTS[grain]))


def write_date_partitions(
    df: DataFrame, path: str, date: Column | str, grain: str = "month"
) -> None:
    """Write a Parquet table partitioned by the month or day of `date`."""
    _build_writer(with_date_parts(df, date, grain), path, DATE_PARTS[grain]).parquet(
        path
    )


def full_refresh(rows: DataFrame, path: str) -> DataFrame:
    """Reload a dimension table. `rows` is materialized first, so a failure computing it leaves the table unchanged."""
    return write_table(materialize(rows), path)


def require_columns(df: DataFrame, required: Sequence[str]) -> None:
    """Raise a `ValueError` listing any required columns that are missing from `df`."""
    if missing := [name for name in required if name not in df.columns]:
        raise ValueError(f"Required columns are missing: {', '.join(missing)}")


def merge_into_partitions(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Overwrite only the partitions present in `rows` with `merge_fn(existing rows in those partitions, rows)`.

    Other partitions are neither read nor written. Plain Parquet has no transactions, and Spark deletes a partition
    before moving in its replacement. The merged data is therefore first staged in a journal next to the table, and
    the next call replays any interrupted overwrite from there. Use a single writer per table, and make `merge_fn`
    idempotent so that a failed write can be retried.
    """
    if not partition_by:
        raise ValueError("Slices can be replaced only in a partitioned table.")
    spark = rows.sparkSession
    journal_dir = f"{path}.journal"
    for entry_dir in (
        f"{journal_dir}/{name}" for name in list_names(spark, journal_dir)
    ):
        if exists(spark, f"{entry_dir}/{_WRITTEN}") and not exists(
            spark, f"{entry_dir}/{_SWAPPED}"
        ):
            _swap_in(
                read_parquet_or_empty(spark, entry_dir, rows.schema), path, partition_by
            )
            touch(spark, f"{entry_dir}/{_SWAPPED}")
    existing = read_parquet_or_empty(spark, path, rows.schema)
    if not exists(spark, path):
        _swap_in(merge_fn(existing, rows), path, partition_by)
        return
    rows = materialize(rows)
    entry_dir = f"{journal_dir}/{uuid.uuid4().hex}"
    merged = write_table(
        merge_fn(_prune_to_affected_partitions(existing, rows, partition_by), rows),
        entry_dir,
    )
    touch(spark, f"{entry_dir}/{_WRITTEN}")
    _swap_in(merged, path, partition_by)
    # Delete the marker first so that a partially deleted journal entry is never replayed.
    for cleanup_path in (f"{entry_dir}/{_WRITTEN}", entry_dir):
        get_file_system(spark, entry_dir).delete(hadoop_path(spark, cleanup_path), True)


def _swap_in(partitions: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    _build_writer(partitions, path, partition_by).option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path)


def replace_where(
    rows: DataFrame, path: str, partition_by: Sequence[str], predicate: Column
) -> None:
    """Replace existing rows that match `predicate` with `rows`, only in the partitions present in `rows`."""
    merge_into_partitions(
        rows,
        path,
        partition_by,
        lambda existing, updates: existing.filter(~is_true(predicate)).unionByName(
            updates
        ),
    )


def _prune_to_affected_partitions(
    existing: DataFrame, rows: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Filter `existing` to the partitions present in `rows`, using literal values to enable partition pruning."""
    partition_key = concat_ws(
        "/", *[coalesce(col(c).cast("string"), lit("")) for c in partition_by]
    )
    affected_partitions = collect_bounded(
        rows.select(partition_key).distinct(), MAX_REWRITTEN_PARTITIONS, "partitions"
    )
    return existing.filter(partition_key.isin([row[0] for row in affected_partitions]))
