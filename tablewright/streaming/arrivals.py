"""Incrementally process the files added to a landing directory since the last run.

Each query processes its backlog and stops, so it can be scheduled at any frequency. Its checkpoint
tracks the processed files, so an interrupted run resumes without skipping or duplicating any.
Files must be added atomically, and a corrected file needs a new name.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tablewright.sources.files import csv_read_options


def _build_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    # By default, files over a week older than the newest one are ignored, which would drop late-arriving data.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup="true", maxFileAge="36500d"
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_csv_stream(
    spark: SparkSession,
    source_dir: str,
    schema: str,
    files_per_batch: int | None = None,
    encoding: str = "utf-8",
) -> DataFrame:
    """Read the CSV files under a directory as a stream. Each file must have a header."""
    return (
        _build_stream_reader(spark, schema, files_per_batch)
        .options(**csv_read_options(spark, encoding))
        .csv(source_dir)
    )


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    schema: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files under a directory as a stream."""
    return _build_stream_reader(spark, schema, files_per_batch).parquet(source_dir)


def ingest_new_files(
    stream: DataFrame,
    table_path: str,
    checkpoint_dir: str,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Start a query that appends a stream to a Parquet table with exactly-once semantics."""
    writer = stream.writeStream.format("parquet").partitionBy(*partition_by)
    return (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start(table_path)
    )


def handle_new_files(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to `batch_handler`. A restart may replay the last batch."""
    writer = stream.writeStream.foreachBatch(batch_handler)
    return (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all streaming queries to terminate. If one fails, the others are stopped."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
