"""Byte-level BPE by a global distinct-word shuffle.

Texts are exploded into pre-tokens ("words") and their positions. The words are shuffled by hash, so that each
distinct word of the whole corpus is merged exactly once; its ids are joined back and laid out by position.
Words are pre-aggregated per block of documents before the shuffle, so the most frequent word costs no more than
any other that every block uses, and the positions never move.
"""

import base64
import heapq
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit
from pyspark.sql.pandas.types import to_arrow_schema
from zstandard import ZstdCompressor, ZstdDecompressor

from tablewright.llm.arrays import (
    arrow_schema,
    as_bytes,
    build_record_batch,
    hash_strings,
    split_batches,
    find_run_starts,
    build_arrow_table,
)
from tablewright.llm.batches import map_batches
from tablewright.llm.blocks import (
    repartition_by_shard,
    batch_payload_rows,
    iter_shard_groups,
    estimate_num_shards,
    store_blocks,
)
from tablewright.llm.tables import select_id_and_text

# The pre-token pattern that the GPT-2 family of vocabularies was trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_VOCABULARY = 1_000_000
BLOCK_BYTES = 12 << 20
TEXT_BYTES_PER_SHARD = 32 << 20
_DECODE_BATCH_SIZE = 1 << 18
# A byte that never occurs in UTF-8, and the sign bit, which no id uses.
_BETWEEN_WORDS, _ENDS_WORD = b"\xff", -1 << 31

_BLOCK_SCHEMA = "doc_ids array<long>, n_words array<int>, positions binary, parcels map<int, binary>"
_PAYLOAD_SCHEMA = "block long, shard int, parcel binary"
_ENCODED_SCHEMA = "doc_id long, ids array<int>"


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by rank, which is both the token's id and its priority as a merge."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if len(self.ranks) > MAX_VOCABULARY:
            raise ValueError(
                f"Tasks receive the vocabulary whole, so it may have at most {MAX_VOCABULARY} tokens."
            )
        if not all(bytes([code]) in self.ranks for code in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte."
            )

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read a rank file, whose lines hold a token in base64 and its rank."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def token_table(self) -> pa.Table:
        """The table of `id` and `bytes`."""
        return pa.table(
            {
                "id": pa.array(self.ranks.values(), pa.int32()),
                "bytes": pa.array(self.ranks, pa.binary()),
            }
        )


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one word: the neighbours whose union ranks lowest are merged, leftmost first, while any can be."""
    if word in ranks:
        return [ranks[word]]
    size, rank_of = len(word), ranks.get
    end_of = list(range(1, size + 2))
    start_before = list(range(-1, size))
    merges = [
        (rank, at, at + 2)
        for at in range(size - 1)
        if (rank := rank_of(word[at : at + 2])) is not None
    ]
    heapq.heapify(merges)
    while merges:
        _, start, end = heapq.heappop(merges)
        middle = end_of[start]
        if not middle or end_of[middle] != end:
            continue
        end_of[start], end_of[middle], start_before[end] = end, 0, start
        if start and (rank := rank_of(word[start_before[start] : end])) is not None:
            heapq.heappush(merges, (rank, start_before[start], end))
        if end < size and (rank := rank_of(word[start : end_of[end]])) is not None:
            heapq.heappush(merges, (rank, start, end_of[end]))
    return [ranks[word[start:end]] for start, end in enumerate(end_of[:size]) if end]


def _to_byte_planes(numbers: bytes) -> bytes:
    """32-bit numbers as all their first bytes, then all second ones, and so on, which compresses far better."""
    return numbers[0::4] + numbers[1::4] + numbers[2::4] + numbers[3::4]


def _decompress_byte_planes(parcels: Iterable[bytes]) -> np.ndarray:
    """The numbers of compressed `_byte_planes`, end to end."""
    planes = [
        np.frombuffer(data, np.uint8).reshape(4, -1)
        for data in map(ZstdDecompressor().decompress, parcels)
    ]
    return np.hstack([np.zeros((4, 0), np.uint8), *planes]).T.flatten().view(np.int32)


def _build_list_array(
    lengths: np.ndarray, values: pa.Array | np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), values
    )


def _explode_words(texts: DataFrame, pattern: str, shards: int) -> DataFrame:
    """One row per block: its distinct words in a parcel per shard, and which of them stands at each position."""
    schema = arrow_schema(_BLOCK_SCHEMA)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(pattern).findall
        compress = ZstdCompressor(1).compress
        for block in split_batches(batches, BLOCK_BYTES):
            slot_of = defaultdict(count().__next__)
            slots = array("i")
            lengths = []
            for text in block["text"]:
                words = split(text.as_py(), concurrent=False)
                slots.extend(map(slot_of.__getitem__, words))
                lengths.append(len(words))
            words = pa.array(list(slot_of), pa.large_string())
            shard_of = hash_strings(words) % np.uint64(shards)
            # Within a parcel words keep the order of their slots, so the shard of each slot restores the whole order.
            order = np.argsort(shard_of, kind="stable")
            dealt, starts = (
                as_bytes(words)[order].tolist(),
                find_run_starts(shard_of[order]).tolist(),
            )
            parcels = [
                compress(_BETWEEN_WORDS.join(dealt[a:b]))
                for a, b in zip(starts, [*starts[1:], len(dealt)])
            ]
            addressed = list(zip(shard_of[order[starts]].tolist(), parcels))
            positions = compress(
                _to_byte_planes(slots.tobytes() + shard_of.astype(np.int32).tobytes())
            )
            yield build_record_batch(
                schema,
                [block["doc_id"].to_pylist()],
                [lengths],
                [positions],
                [addressed],
            )

    return map_batches(texts, run, _BLOCK_SCHEMA)


def _encode_words(parcels: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Answer each parcel of words with their ids, the last id of each word being marked."""
    shared = parcels.sparkSession.sparkContext.broadcast(vocabulary.ranks)
    schema = arrow_schema(_PAYLOAD_SCHEMA)

    def marked_ids(word: bytes) -> bytes:
        ids = array("i", merge_word(word, shared.value))
        ids[-1] |= _ENDS_WORD
        return ids.tobytes()

    def answers(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        compress = ZstdCompressor(1).compress
        decompress = ZstdDecompressor().decompress
        for shard, rows in iter_shard_groups(batches):
            ids_of = cache(marked_ids)
            for row in rows:
                ids = b"".join(
                    map(ids_of, decompress(row["parcel"]).split(_BETWEEN_WORDS))
                )
                yield row["block"], shard, compress(_to_byte_planes(ids))

    return map_batches(
        repartition_by_shard(parcels),
        lambda batches: batch_payload_rows(schema, answers(batches)),
        _PAYLOAD_SCHEMA,
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per row: `doc_id` and the `ids` of its whole text, without special tokens.

    A null or empty text has no ids. Every input row gives one row, whatever its id, and other columns are ignored.
    A task holds one block at a time, or the distinct words of one shard, and the shards grow in number with the corpus.
    """
    schema = arrow_schema(_ENCODED_SCHEMA)

    def reassemble(block: pa.Table, answers: pa.Table) -> pa.Table:
        n_words = block["n_words"][0].values.to_numpy()
        slots, shard_of = np.split(
            _decompress_byte_planes(as_bytes(block["positions"])), [n_words.sum()]
        )
        marked = _decompress_byte_planes(as_bytes(answers.sort_by("shard")["parcel"]))
        word_ids = _build_list_array(
            np.diff(np.flatnonzero(marked < 0), prepend=-1), marked & ~_ENDS_WORD
        )
        answer_of = np.argsort(np.argsort(shard_of, kind="stable")).astype(np.int32)
        laid_out = word_ids.take(answer_of[slots])
        n_ids = np.diff(laid_out.offsets.to_numpy()[np.r_[0, np.cumsum(n_words)]])
        return build_arrow_table(
            schema,
            block["doc_ids"][0].values,
            _build_list_array(n_ids, laid_out.values),
        )

    blocks = store_blocks(
        _explode_words(
            select_id_and_text(docs),
            vocabulary.pattern,
            estimate_num_shards(docs, TEXT_BYTES_PER_SHARD),
        )
    )
    answers = _encode_words(
        blocks.select("block", explode("parcels").alias("shard", "parcel")), vocabulary
    )
    positions = blocks.drop("parcels")
    together = (
        positions.toDF(*positions.columns)
        .groupBy("block")
        .cogroup(answers.groupBy("block"))
    )
    return together.applyInArrow(reassemble, _ENCODED_SCHEMA)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the bytes that `ids` stand for as `decoded`, replacing any column of that name.

    Each task hash-joins its ids with a broadcast copy of the token-byte table, which keeps them in order and needs no
    shuffle. The result is null where `ids` is null or holds a null or an unknown id, and empty where it is empty.
    """
    rows = encoded.drop("decoded")
    struct = rows.withColumn("decoded", lit(None).cast("binary")).schema
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary.token_table())
    schema = to_arrow_schema(struct)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, tokens = (column.combine_chunks() for column in shared.value.columns)
        for piece in split_batches(batches, _DECODE_BATCH_SIZE, "ids"):
            joined = tokens.take(pc.index_in(piece["ids"].flatten(), ids))
            lengths = pc.list_value_length(piece["ids"])
            texts = pc.binary_join(
                _build_list_array(lengths.fill_null(0).to_numpy(), joined), b""
            )
            yield build_record_batch(
                schema, *piece.columns, pc.if_else(lengths.is_valid(), texts, None)
            )

    return map_batches(rows, run, struct)
