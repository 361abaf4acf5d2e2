"""Versioned snapshots and models: one directory per version, committed once it contains a `_SUCCESS` marker."""

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tablewright.sources.files import exists, list_names, touch
from tablewright.sources.sinks import write_table

_VERSION_PREFIX = "version="
_SUCCESS_MARKER = "_SUCCESS"


def new_version() -> str:
    """Generate a version name from the current UTC time, so that versions sort chronologically."""
    return dt.datetime.now(dt.UTC).strftime("%Y%m%dT%H%M%S%f")


def version_path(root: str, version: str) -> str:
    """Return the directory path for a version."""
    if not version or "/" in version:
        raise ValueError(f"A version must be a plain name, not {version!r}.")
    return f"{root}/{_VERSION_PREFIX}{version}"


def latest_version(spark: SparkSession, root: str) -> str:
    """Return the committed version whose name sorts last. In-progress and abandoned versions are ignored."""
    for name in reversed(list_names(spark, root)):
        if name.startswith(_VERSION_PREFIX) and exists(
            spark, f"{root}/{name}/{_SUCCESS_MARKER}"
        ):
            return name.removeprefix(_VERSION_PREFIX)
    raise FileNotFoundError(f"No finished version in {root}; publish one first.")


def get_latest_version_path(spark: SparkSession, root: str) -> str:
    """Return the directory of the latest committed version."""
    return version_path(root, latest_version(spark, root))


@contextmanager
def publishing(
    spark: SparkSession, root: str, version: str | None = None
) -> Iterator[str]:
    """Yield a version directory for one or more writes, and commit the version when the block succeeds."""
    version_dir = version_path(root, version or new_version())
    yield version_dir
    touch(spark, f"{version_dir}/{_SUCCESS_MARKER}")


def write_snapshot(df: DataFrame, root: str, version: str | None = None) -> DataFrame:
    """Write `df` as a versioned snapshot and return it. Other versions are unchanged."""
    with publishing(df.sparkSession, root, version) as version_dir:
        return write_table(df, version_dir)


def read_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest committed snapshot."""
    return spark.read.parquet(get_latest_version_path(spark, root))
