"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

A count `c` is quantised to the level `1 + floor(log2 c)`, and the n-gram is inserted once for each level up to that.
A lookup probes successive levels until one is absent. The filter stores no words and takes about two bytes
per n-gram, which lets tasks score their texts against a broadcast copy.
Based on Talbot and Osborne, "Smoothed Bloom Filter Language Models" (2007).
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from tablewright.llm import bloom
from tablewright.llm.arrays import (
    arrow_schema,
    as_bytes,
    build_record_batch,
    combine_hashes,
    map_texts,
    split_batches,
    find_run_starts,
    serialize_by_shard,
    get_shard_slices,
    split_words,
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
from tablewright.llm.tables import select_id_and_text, sanitize_text
from tablewright.runtime import materialize_table

MAX_BROADCAST_BYTES = 256 << 20
TEXT_BYTES_PER_SHARD = 16 << 20
MAX_LEVEL = 48
_BLOCK_BYTES = 5 << 20
_PENDING_BYTES = 16 << 20
_COUNT_DTYPE = np.dtype([("key", np.uint64), ("count", np.uint8)])
_END_TOKEN_HASH = np.uint64(0x5BD1E9955BD1E995)
_SHARD_SCHEMA = (
    "shard int, bits binary, words binary, counts binary, n_tokens long, n_words long"
)
_SCORE_SCHEMA = "n_tokens long, n_known long, unigram_score double, score double"


@dataclass(frozen=True)
class Smoothing:
    """Parameters for linear interpolation with additive unigram smoothing.

    Each order with a known context is interpolated with `weight`, and `added` is the pseudocount for every unigram.
    """

    order: int
    n_tokens: int
    n_words: int
    weight: float = 0.3
    added: float = 0.1

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        """Return smoothed unigram probabilities for `counts`, treating all unknown tokens as one extra word."""
        return (counts + self.added) / (self.n_tokens + self.added * (self.n_words + 1))


@dataclass(frozen=True)
class NgramModel:
    """A sharded Bloom filter and exact unigram counts, stored as one row per hash range."""

    shards: DataFrame
    n_shards: int
    n_bytes: int
    smoothing: Smoothing


def _extract_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's row index, the keys of the n-grams ending at it for each order, and their validity mask.

    The end token of one text serves as the start token of the next. Keys are odd for unigrams and even otherwise.
    """
    words = split_words(pc.ascii_lower(texts))
    lengths = np.bincount(words.rows, minlength=len(texts)) + 1
    row_indices = np.repeat(np.arange(len(texts)), lengths)
    keys = np.full((order, len(row_indices)), _END_TOKEN_HASH)
    keys[0, np.arange(len(words.rows)) + words.rows] = words.hashes() | 1
    for n in range(1, order):
        keys[n] = combine_hashes(np.roll(keys[n - 1], 1), keys[0]) & ~np.uint64(1)
    positions = (
        np.arange(len(row_indices)) - (np.cumsum(lengths) - lengths)[row_indices]
    )
    return row_indices, keys, np.arange(order)[:, None] <= positions + 1


def _merge_counts(
    keys: np.ndarray, counts: np.ndarray, buffer: bytearray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge in the partial counts serialized in `buffer`, and return the sorted, distinct keys with their totals."""
    partial_counts = np.frombuffer(buffer, _COUNT_DTYPE)
    keys = np.concatenate([keys, partial_counts["key"]])
    counts = np.concatenate([counts, partial_counts["count"]])
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(counts[order], starts)


def _count_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return sorted keys with 8-bit counts. Nearly all counts are small, so large ones are split across entries."""
    keys = np.sort(ngrams)
    starts = np.flatnonzero(
        np.r_[True, keys[1:] != keys[:-1]] | (np.arange(len(keys)) % 255 == 0)
    )
    return np.rec.fromarrays(
        [keys[starts], np.diff(starts, append=len(keys))], _COUNT_DTYPE
    ).view(np.ndarray)


def _build_shard(payload_rows: Iterable[dict], bits_per_entry: int) -> tuple:
    keys = np.zeros(0, np.uint64)
    counts = np.zeros(0, np.int64)
    buffer = bytearray()
    for row in payload_rows:
        buffer += row["parcel"]
        if len(buffer) > _PENDING_BYTES:
            (keys, counts), buffer = _merge_counts(keys, counts, buffer), bytearray()
    keys, counts = _merge_counts(keys, counts, buffer)
    levels = np.frexp(counts)[1]
    bits = np.zeros(math.ceil(levels.sum() * bits_per_entry / 64) + 8, np.uint64)
    for level in range(1, levels.max() + 1):
        bloom.add(bits, combine_hashes(keys[levels >= level], level))
    is_unigram = (keys & 1) == 1
    return (
        bits.tobytes(),
        keys[is_unigram].tobytes(),
        counts[is_unigram].tobytes(),
        counts[is_unigram].sum(),
        is_unigram.sum(),
    )


def fit_ngram_model(
    docs: DataFrame, order: int = 2, bits_per_entry: int = 12
) -> NgramModel:
    """Count all n-grams up to `order` in the `text` column, and store them in a Bloom filter sized to fit.

    Text is split on ASCII whitespace, with A to Z lower-cased and one end token per text. Null text is treated as
    empty, and duplicate rows are counted each time. Twelve bits per entry give a false positive rate of about 1%.
    Words are identified by 63-bit hashes.
    """
    texts = docs.select(sanitize_text())
    n_shards = estimate_num_shards(docs, TEXT_BYTES_PER_SHARD / max(order - 1, 1))
    payload_ddl = "shard int, parcel binary"
    payload_schema = arrow_schema(payload_ddl)
    shard_schema = arrow_schema(_SHARD_SCHEMA)

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, _BLOCK_BYTES):
            _, ngrams, is_valid = _extract_ngrams(chunk["text"], order)
            partial_counts = _count_ngrams(ngrams[is_valid])
            yield build_record_batch(
                payload_schema,
                *serialize_by_shard(partial_counts, partial_counts["key"], n_shards),
            )

    def build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, payload_rows in iter_shard_groups(batches):
            yield build_record_batch(
                shard_schema,
                [shard],
                *([value] for value in _build_shard(payload_rows, bits_per_entry)),
            )

    shards = materialize_table(
        map_batches(
            repartition_by_shard(map_batches(texts, count_ngrams, payload_ddl)),
            build_shards,
            _SHARD_SCHEMA,
        )
    )
    shard_bytes = length("bits") + length("words") + length("counts")
    totals = shards.agg(F.sum(shard_bytes), F.sum("n_tokens"), F.sum("n_words")).first()
    n_bytes, n_tokens, n_words = (total or 0 for total in totals)
    return NgramModel(shards, n_shards, n_bytes, Smoothing(order, n_tokens, n_words))


def _look_up_keys(shard: dict | None, keys: np.ndarray) -> np.ndarray:
    """Look up keys in one shard, returning each key's Bloom filter level and, for unigrams, its exact count."""
    results = np.zeros((len(keys), 2), np.int64)
    if shard is None:
        return results
    bits = np.frombuffer(shard["bits"], np.uint64)
    words = np.frombuffer(shard["words"], np.uint64)
    present, level = np.arange(len(keys)), 1
    while len(present) and level <= MAX_LEVEL:
        present = present[bloom.contains(bits, combine_hashes(keys[present], level))]
        results[present, 0] = level
        level += 1
    if len(words):
        unigrams = np.flatnonzero(keys & 1)
        positions = np.searchsorted(words, keys[unigrams]).clip(max=len(words) - 1)
        results[unigrams, 1] = np.where(
            words[positions] == keys[unigrams],
            np.frombuffer(shard["counts"], np.int64)[positions],
            0,
        )
    return results


def _score(
    texts: pa.Array, smoothing: Smoothing, look_up: Callable[[np.ndarray], np.ndarray]
) -> list[np.ndarray]:
    row_indices, ngrams, is_valid = _extract_ngrams(texts, smoothing.order)
    keys, key_indices = np.unique(ngrams, return_inverse=True)
    key_levels, exact_counts = look_up(keys).T
    # Mean of the counts that quantise to each level.
    mean_counts = np.r_[0, 1.5 * 2.0 ** np.arange(MAX_LEVEL) - 0.5]
    levels = key_levels[key_indices[0]]
    counts = exact_counts[key_indices[0]]
    probs = smoothing.unigram(mean_counts[levels].clip(max=smoothing.n_tokens))
    for n in range(1, smoothing.order):
        context_levels = np.roll(levels, 1) * is_valid[n]
        # An n-gram is never more frequent than its prefix or suffix, which rules out most Bloom filter false positives.
        levels = np.minimum(
            key_levels[key_indices[n]], np.minimum(context_levels, levels)
        )
        ngram_probs = mean_counts[levels] / np.maximum(mean_counts[context_levels], 1)
        probs = np.where(
            context_levels > 0,
            smoothing.weight * ngram_probs + (1 - smoothing.weight) * probs,
            probs,
        )
    log_probs = (
        np.bincount(row_indices, np.log10(values))
        for values in (smoothing.unigram(counts), probs)
    )
    return [
        np.bincount(row_indices),
        np.bincount(row_indices[counts > 0], minlength=len(texts)),
        *log_probs,
    ]


def _score_by_broadcast(texts: DataFrame, model: NgramModel) -> DataFrame:
    shard_rows = model.shards.select(
        "shard", "bits", "words", "counts"
    ).toLocalIterator(prefetchPartitions=True)
    broadcast_shards = texts.sparkSession.sparkContext.broadcast(
        {row.shard: row.asDict() for row in shard_rows}
    )
    n_shards = model.n_shards
    smoothing = model.smoothing

    def look_up(keys: np.ndarray) -> np.ndarray:
        shards, slices = get_shard_slices(keys, n_shards)
        return np.concatenate(
            [
                _look_up_keys(broadcast_shards.value.get(shard), keys[span])
                for shard, span in zip(shards, slices)
            ]
        )

    return map_texts(
        texts, lambda batch: _score(batch, smoothing, look_up), _SCORE_SCHEMA
    )


def _score_by_shuffle(texts: DataFrame, model: NgramModel) -> DataFrame:
    """Score texts by shuffling each block's distinct n-grams to the model shards and the lookup results back."""
    n_shards = model.n_shards
    smoothing = model.smoothing
    block_ddl = "doc_ids array<long>, texts array<string>"
    payload_ddl = "block long, shard int, parcel binary"
    block_schema, payload_schema, result_schema = map(
        arrow_schema, (block_ddl, payload_ddl, f"doc_id long, {_SCORE_SCHEMA}")
    )

    def build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, _BLOCK_BYTES):
            yield build_record_batch(
                block_schema, [chunk["doc_id"].to_pylist()], [chunk["text"].to_pylist()]
            )

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, block_texts in zip(
                batch["block"].to_pylist(), batch["texts"]
            ):
                keys = np.unique(
                    _extract_ngrams(block_texts.values, smoothing.order)[1]
                )
                shards, payloads = serialize_by_shard(keys, keys, n_shards)
                yield build_record_batch(
                    payload_schema, [block_id] * len(shards), shards, payloads
                )

    def iter_lookup_results(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for shard, rows in iter_shard_groups(batches):
            shard_row = None
            for row in rows:
                if row["block"] is None:
                    shard_row = row
                else:
                    yield row["block"], shard, _look_up_keys(
                        shard_row, np.frombuffer(row["parcel"], np.uint64)
                    ).tobytes()

    def build_responses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batch_payload_rows(payload_schema, iter_lookup_results(batches))

    def score_block(block: pa.Table, payloads: pa.Table) -> pa.Table:
        lookup_results = np.frombuffer(
            b"".join(as_bytes(payloads.sort_by("shard")["parcel"])), np.int64
        ).reshape(-1, 2)
        scores = _score(block["texts"][0].values, smoothing, lambda _: lookup_results)
        return build_arrow_table(result_schema, block["doc_ids"][0].values, *scores)

    blocks = store_blocks(map_batches(texts, build_blocks, block_ddl))
    requests_and_shards = map_batches(blocks, build_requests, payload_ddl).unionByName(
        model.shards, allowMissingColumns=True
    )
    responses = map_batches(
        repartition_by_shard(requests_and_shards, "block"), build_responses, payload_ddl
    )
    cogrouped = (
        blocks.toDF(*blocks.columns)
        .groupBy("block")
        .cogroup(responses.groupBy("block"))
    )
    return cogrouped.applyInArrow(score_block, f"doc_id long, {_SCORE_SCHEMA}")


def score_texts(
    docs: DataFrame, model: NgramModel, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Score each row, returning `doc_id`, `n_tokens`, `n_known`, `unigram_score`, `score` and `perplexity`.

    `score` is the log10 probability of the whole text, interpolated across orders from the Bloom filter counts.
    `n_known` and `unigram_score` use the exact unigram counts and serve as a baseline for comparison.
    A model of up to `max_broadcast_bytes` is broadcast; a larger one is probed through a shuffle, with the same result.

    A null or empty text consists of only the end token. A model fitted on no texts scores every text 0. Every input
    row produces one output row, regardless of its id, and other columns are ignored.
    """
    score_fn = (
        _score_by_broadcast
        if model.n_bytes <= max_broadcast_bytes
        else _score_by_shuffle
    )
    return score_fn(select_id_and_text(docs), model).withColumn(
        "perplexity", F.pow(10, -col("score") / col("n_tokens"))
    )
