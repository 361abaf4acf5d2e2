"""File sources: CSV and JSON Lines with explicit schemas, file listings and monthly partitions."""

import calendar
import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    make_date,
    regexp_extract,
    replace,
    substr,
    url_decode,
)
from pyspark.sql.types import StructType

from tablewright.functions.logic import ColumnLike, all_of
from tablewright.functions.text import empty_to_null

# RFC 4180 with a header. An empty field is null, and `""` is an empty string.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# In multiline mode, a CSV file is not splittable and is read by one task. See `bulk_csv` for an alternative.
LINE_BREAKS_SETTING = "spark.tablewright.csvLineBreaks"

# Java's "cp949" is an IBM code page that garbles the extended Hangul syllables; the Windows code page is MS949.
_JAVA_CHARSETS = {"utf-8": "UTF-8", "cp949": "MS949", "euc-kr": "EUC-KR"}


def csv_read_options(spark: SparkSession, encoding: str = "utf-8") -> dict[str, str]:
    """Return reader options for CSV files with headers, encoded in UTF-8, CP949 or EUC-KR.

    The header must match the declared schema. The Korean encodings enable `spark.sql.legacy.javaCharsets`
    on the session, because Spark rejects them otherwise. If there are no multiline values, set
    `spark.tablewright.csvLineBreaks` to false so that large files are split across tasks.
    """
    charset = _JAVA_CHARSETS.get(encoding.lower())
    if charset is None:
        raise ValueError(
            f"Unknown encoding {encoding!r}; use one of {', '.join(_JAVA_CHARSETS)}."
        )
    if charset != "UTF-8":
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    return {
        **CSV_DIALECT,
        "encoding": charset,
        "multiLine": spark.conf.get(LINE_BREAKS_SETTING, "true"),
        "enforceSchema": "false",
        "recursiveFileLookup": "true",
        # The default null marker is the empty string, which would cause `""` to be read as null too.
        "nullValue": "\0",
    }


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    encoding: str = "utf-8",
    **options: str,
) -> DataFrame:
    """Read a CSV file with a header, or all files under a directory. `options` are passed to Spark's reader."""
    return (
        spark.read.schema(schema)
        .options(**{**csv_read_options(spark, encoding), **options})
        .csv(path)
    )


def file_name_contains_all(tokens: Sequence[str]) -> Column:
    """Return a predicate that prunes a file scan to the files whose names contain every token."""
    file_name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    return all_of(file_name.contains(token) for token in tokens)


def read_matching_csv(
    spark: SparkSession,
    root: str,
    tokens: Sequence[str],
    schema: str,
    encoding: str = "utf-8",
    **options: str,
) -> DataFrame:
    """Read the CSV files under `root` whose names contain every token. No other file is opened."""
    return read_csv(spark, root, schema, encoding, **options).filter(
        file_name_contains_all(tokens)
    )


def read_jsonl(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read JSON Lines. Partition columns in the schema are populated from `column=value` directories."""
    return spark.read.schema(schema).json(path)


def list_files(spark: SparkSession, root: str, glob_pattern: str = "*") -> DataFrame:
    """List the files under `root` with their relative `path`, `modified_at` and `body` (the content as a string).

    No file is opened unless `body` is used.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup="true", pathGlobFilter=glob_pattern
    )
    root_path = hadoop_path(spark, root)
    prefix = (
        get_file_system(spark, root).makeQualified(root_path).toString().rstrip("/")
    )
    return reader.load(root).select(
        substr("path", lit(len(prefix) + 2)).alias("path"),
        col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        col("content").cast("string").alias("body"),
    )


def extract_path_columns(
    path: ColumnLike, pattern: str, column_types: Mapping[str, str]
) -> dict[str, Column]:
    """Extract a typed column per regex capture group, in order. Values are null if the path does not match."""
    return {
        name: empty_to_null(regexp_extract(path, pattern, group)).try_cast(data_type)
        for group, (name, data_type) in enumerate(column_types.items(), start=1)
    }


def get_trailing_month_range(
    end_month: str, lookback_days: int
) -> tuple[dt.date, dt.date]:
    """Return the first and last date of a lookback from the end of `end_month` (`yyyy-MM`), widened to full months."""
    year, month = map(int, end_month.split("-"))
    end_date = dt.date(year, month, calendar.monthrange(year, month)[1])
    return (end_date - dt.timedelta(lookback_days)).replace(day=1), end_date


def read_trailing_partitions(
    spark: SparkSession, root: str, schema: str, end_month: str, lookback_days: int
) -> DataFrame:
    """Read only the `year=/month=` Parquet partitions in the lookback window. Missing partitions are skipped."""
    start_date, end_date = get_trailing_month_range(end_month, lookback_days)
    df = spark.read.schema(f"{schema}, year int, month int").parquet(root)
    return df.filter(
        make_date("year", "month", lit(1)).between(start_date, end_date)
    ).drop("year", "month")


def hadoop_path(spark: SparkSession, path: str):
    """Return a Hadoop `Path` for a location on any file system that the cluster supports."""
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def get_file_system(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` for a path."""
    return hadoop_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    return get_file_system(spark, path).exists(hadoop_path(spark, path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    get_file_system(spark, path).create(hadoop_path(spark, path), True).close()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's immediate children, or an empty list if it does not exist."""
    if not exists(spark, directory):
        return []
    entries = get_file_system(spark, directory).listStatus(
        hadoop_path(spark, directory)
    )
    return sorted(entry.getPath().getName() for entry in entries)
