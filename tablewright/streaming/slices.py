"""Incremental table updates from micro-batches: upserts, deduplicated appends and archiving."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tablewright.operators.joins import (
    anti_join,
    join_group_columns,
    distinct_keys,
    semi_join,
)
from tablewright.runtime import materialize
from tablewright.sources.sinks import (
    merge_into_partitions,
    read_parquet_or_empty,
    write_table,
)


def upsert_by_key(
    df: DataFrame,
    table_path: str,
    partition_by: Sequence[str],
    keys: Sequence[str],
    version: str | None = None,
) -> None:
    """Upsert `df`, replacing existing rows with the same non-null `keys`. Each key must belong to one partition.

    With a `version` column, `df` must contain one version per key, and existing rows with a higher version
    are kept. The result is then independent of arrival order and unaffected by replayed batches.
    """

    def merge(existing: DataFrame, updates: DataFrame) -> DataFrame:
        if version:
            existing_versions = distinct_keys(
                existing, [*keys, version]
            ).withColumnRenamed(version, "_held")
            is_current = col("_held").isNull() | (col("_held") <= col(version))
            updates = (
                join_group_columns(updates, existing_versions, keys, "left")
                .filter(is_current)
                .drop("_held")
            )
        return anti_join(existing, updates, keys).unionByName(updates)

    merge_into_partitions(df, table_path, partition_by, merge)


def _read_other_batches(
    schema_source: DataFrame, table_path: str, batch_id: int
) -> DataFrame:
    schema = schema_source.selectExpr("*", "bigint(NULL) AS batch").schema
    return read_parquet_or_empty(schema_source.sparkSession, table_path, schema).filter(
        col("batch") != batch_id
    )


def append_batch(
    df: DataFrame, table_path: str, batch_id: int, keys: Sequence[str]
) -> None:
    """Write a batch to its own partition, deduplicated by `keys` against other batches, which are not rewritten."""
    write_table(
        anti_join(df, _read_other_batches(df, table_path, batch_id), keys).hint(
            "rebalance"
        ),
        f"{table_path}/batch={batch_id}",
    )


def archive_and_union_related_rows(
    df: DataFrame, archive_dir: str, batch_id: int, keys: Sequence[str]
) -> DataFrame:
    """Archive a batch and return its union with the rows from other batches that share its non-null `keys`.

    For a delivery split across several files, this returns all rows received so far. A per-batch key index
    avoids scanning the archive in the common case where no other batch has matching keys.
    """
    batch_rows = write_table(df, f"{archive_dir}/rows/batch={batch_id}")
    key_index = write_table(
        distinct_keys(batch_rows, keys), f"{archive_dir}/index/batch={batch_id}"
    )
    matching_keys = semi_join(
        _read_other_batches(key_index, f"{archive_dir}/index", batch_id),
        key_index,
        keys,
    )
    min_batch_id, max_batch_id = matching_keys.agg(
        F.min("batch"), F.max("batch")
    ).first()
    if min_batch_id is None:
        return batch_rows
    archived_rows = (
        _read_other_batches(batch_rows, f"{archive_dir}/rows", batch_id)
        .filter(col("batch").between(min_batch_id, max_batch_id))
        .drop("batch")
    )
    return materialize(
        batch_rows.union(semi_join(archived_rows, key_index, keys).subtract(batch_rows))
    )
