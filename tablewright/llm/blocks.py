"""Hash-sharded key lookups for blocks, where a block is many documents packed into one row.

Shuffling one row per word moves several times the corpus size. Instead, each block emits its distinct keys in one
payload per shard, and the lookup results are joined back without shuffling the block itself.
"""

import math
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, octet_length

from tablewright.llm.arrays import CHUNK_BYTES, ROW_BYTES, as_bytes, build_record_batch
from tablewright.runtime import (
    repartition_for_fan_out,
    get_shared_dir,
    get_shuffle_partitions,
)

MIN_SHARDS = 256


def estimate_num_shards(docs: DataFrame, text_bytes_per_shard: float) -> int:
    """Estimate a shard count from the corpus size so that each shard's distinct keys fit in task memory."""
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    return max(MIN_SHARDS, math.ceil(text_bytes / text_bytes_per_shard))


def store_blocks(blocks: DataFrame) -> DataFrame:
    """Add a `block` id and write the rows to shared storage, bucketed by that id so joins don't shuffle them."""
    spark = blocks.sparkSession
    table_name = f"blocks_{uuid.uuid4().hex}"
    blocks_with_id = blocks.withColumn("block", monotonically_increasing_id())
    writer = blocks_with_id.write.format("parquet").option(
        "path", f"{get_shared_dir(spark)}/{table_name}"
    )
    writer.bucketBy(get_shuffle_partitions(spark), "block").saveAsTable(table_name)
    bucketed_blocks = spark.table(table_name)
    # Bucketing requires a catalog table. Dropping it is safe: the DataFrame is resolved and the external files remain.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_blocks


def repartition_by_shard(payloads: DataFrame, *sort_cols: str) -> DataFrame:
    """Repartition and sort payloads so that each shard's rows are contiguous within one partition."""
    return repartition_for_fan_out(payloads, "shard").sortWithinPartitions(
        "shard", *sort_cols
    )


def iter_shard_groups(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[dict]]]:
    """Lazily group a partition's rows by shard after `repartition_by_shard`, without buffering a whole shard."""

    def iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
        names = batch.schema.names
        columns = [
            column.to_pylist() if pa.types.is_integer(column.type) else as_bytes(column)
            for column in batch
        ]
        return (dict(zip(names, values)) for values in zip(*columns))

    return groupby(chain.from_iterable(map(iter_rows, batches)), itemgetter("shard"))


def batch_payload_rows(
    schema: pa.Schema, rows: Iterable[tuple]
) -> Iterator[pa.RecordBatch]:
    """Yield size-bounded record batches from rows whose last value is a binary payload."""
    buffered_rows, buffered_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        buffered_bytes += len(row[-1]) + ROW_BYTES
        if buffered_bytes >= CHUNK_BYTES:
            yield build_record_batch(schema, *zip(*buffered_rows))
            buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield build_record_batch(schema, *zip(*buffered_rows))
