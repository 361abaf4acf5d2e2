"""Arrow and NumPy helpers for text batches: size-bounded chunking, word tokenization and hashing."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.llm.batches import map_batches

CHUNK_BYTES = 2 << 20
ROW_BYTES = 128
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema. Call this on the driver, since parsing needs the session."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def build_record_batch(schema: pa.Schema, *columns: Sequence) -> pa.RecordBatch:
    """Build a record batch from one list, NumPy array or Arrow array per field."""
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def build_arrow_table(schema: pa.Schema, *columns: Sequence) -> pa.Table:
    """Build an Arrow table from the same inputs as `build_record_batch`."""
    return pa.Table.from_batches([build_record_batch(schema, *columns)])


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about `limit` bytes or list elements. An oversized row gets its own chunk."""
    for batch in batches:
        values = batch[column]
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_nested(values.type)
            else pc.binary_length(values)
        )
        offsets = np.r_[
            0, np.cumsum(lengths.fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES)
        ]
        start = 0
        while start < batch.num_rows:
            stop = max(
                start + 1,
                int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Sequence[Sequence]], ddl: str
) -> DataFrame:
    """Replace `text` with the columns in `ddl`, computed by `func` from an array of texts. Does not shuffle."""
    passthrough_schema = df.drop("text").schema
    spark_schema = StructType([*passthrough_schema, *StructType.fromDDL(ddl)])
    schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            yield build_record_batch(
                schema,
                *chunk.select(passthrough_schema.names).columns,
                *func(chunk["text"])
            )

    return map_batches(df, process_batches, spark_schema)


def get_text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their start offsets, plus the final end offset."""
    binary_texts = texts.cast(pa.large_binary())
    _, offsets, data = binary_texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary_texts.offset : binary_texts.offset + len(binary_texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Convert each text to a Python bytes object."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across machines."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(strings)), np.uint64, len(strings)
    )


class TokenizedWords(NamedTuple):
    """Dictionary-encoded words in text order: word `i` is `vocabulary[slots[i]]` and belongs to text `rows[i]`."""

    vocabulary: pa.Array
    slots: np.ndarray
    rows: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the hash of every word, computed once per distinct word."""
        return hash_strings(self.vocabulary)[self.slots]


def split_words(texts: pa.Array) -> TokenizedWords:
    """Split texts into words on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    word_indices = words.indices.to_numpy()
    row_indices = np.repeat(
        np.arange(len(texts)), pc.list_value_length(word_lists).to_numpy()
    )
    non_empty = pc.binary_length(words.dictionary).to_numpy()[word_indices] > 0
    return TokenizedWords(
        words.dictionary, word_indices[non_empty], row_indices[non_empty]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine two hashes into one order-sensitive hash."""
    return mix64(first * _HASH_MULTIPLIER + second)


def hash_windows(
    hashes: np.ndarray, row_indices: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start index of every n-gram of `width` words that lies within a single text."""
    n_windows = max(0, len(hashes) - width + 1)
    combined = hashes[:n_windows].copy()
    for offset in range(1, width):
        combined *= _HASH_MULTIPLIER
        combined += hashes[offset : offset + n_windows]
    starts = np.flatnonzero(
        row_indices[:n_windows] == row_indices[width - 1 : width - 1 + n_windows]
    )
    return mix64(combined[starts]), starts


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])


def get_shard_slices(
    sorted_keys: np.ndarray, num_shards: int
) -> tuple[list[int], list[slice]]:
    """Range-partition sorted 64-bit hashes into equal-width shards. Return the non-empty shards' ids and slices."""
    shard_ids = ((sorted_keys >> 32) * np.uint64(num_shards)) >> 32
    starts = find_run_starts(shard_ids).tolist()
    return shard_ids[starts].tolist(), [
        slice(*bounds) for bounds in zip(starts, [*starts[1:], len(shard_ids)])
    ]


def serialize_by_shard(
    entries: np.ndarray, sorted_keys: np.ndarray, num_shards: int
) -> tuple[list[int], list[bytes]]:
    """Partition entries by key with `get_shard_slices`. Return the shard ids and each shard's entries as bytes."""
    shard_ids, slices = get_shard_slices(sorted_keys, num_shards)
    return shard_ids, [entries[shard_slice].tobytes() for shard_slice in slices]


def deserialize_arrays(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> list[np.ndarray]:
    """Return a zero-copy NumPy view of each binary value."""
    return [np.frombuffer(value.as_buffer(), dtype) for value in column]
