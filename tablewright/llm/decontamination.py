"""Detect benchmark items in a corpus, either verbatim or with numbers, names and units substituted.

Documents and items are normalized to templates with typed placeholders, and their token windows are joined by hash.
Matching windows with the same relative offset form an alignment. An alignment is a match if it covers enough of the
item and maps its slots consistently: wherever the item repeats a value, the document repeats the corresponding value.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    bool_or,
    col,
    collect_set,
    count,
    expr,
    flatten,
    struct,
    when,
)

from tablewright.llm import bloom
from tablewright.llm.arrays import arrow_schema, build_record_batch, split_batches
from tablewright.llm.batches import map_batches
from tablewright.llm.tables import select_with_text_hash, exclude_documents
from tablewright.llm.templates import build_templates
from tablewright.operators.joins import join_group_columns
from tablewright.runtime import materialize_table

# Size bounds, in 64-bit words, for the Bloom filter that prunes most windows before the join.
# A saturated filter gives more false positives, but never false negatives.
MIN_FILTER_WORDS = 1 << 16
MAX_FILTER_WORDS = 1 << 22
_WINDOW_SCHEMA = "doc_id long, text_hash long, reading int, key long, width int, place int, n_tokens int, slots array<long>"


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Windows have `window` tokens, of which at most half are placeholders. A shorter item forms a single window, and
    items with fewer than `shortest_item` tokens are skipped as too common. An alignment must cover `enough_tokens`
    tokens or a fraction `enough_share` of the item, and reach `min_consistency`. Consistency is the number of distinct
    item slot values divided by the number of distinct (item value, document value) pairs.
    """

    window: int = 8
    shortest_item: int = 5
    enough_tokens: int = 13
    enough_share: float = 0.8
    min_consistency: float = 0.9


def _extract_windows(
    texts: DataFrame, widths: Sequence[int], predicate: Callable[..., np.ndarray]
) -> DataFrame:
    """Return the template windows that satisfy `predicate(keys, width, text_lengths)`."""
    schema = arrow_schema(_WINDOW_SCHEMA)

    def extract_from_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            for variant, template in enumerate(build_templates(batch["text"])):
                lengths = np.bincount(template.rows, minlength=batch.num_rows)
                for width in widths:
                    keys, starts = template.windows(width)
                    selected = np.flatnonzero(
                        predicate(keys, width, lengths[template.rows[starts]])
                    )
                    selected = selected[
                        2
                        * np.count_nonzero(
                            template.slots(starts[selected], width), axis=1
                        )
                        <= width
                    ]
                    keys, starts, rows = (
                        keys[selected],
                        starts[selected],
                        template.rows[starts[selected]],
                    )
                    yield build_record_batch(
                        schema,
                        *batch.select(["doc_id", "text_hash"]).take(rows).columns,
                        np.full(len(rows), variant),
                        keys.view(np.int64),
                        np.full(len(rows), width),
                        starts - (np.cumsum(lengths) - lengths)[rows],
                        lengths[rows],
                        list(template.slots(starts, width)),
                    )

    return map_batches(texts, extract_from_batches, _WINDOW_SCHEMA)


def _build_bloom_filter(windows: DataFrame, n_windows: int) -> np.ndarray:
    """Build a Bloom filter of the window keys with a distributed aggregation."""
    n_words = int(np.clip(4 * n_windows, MIN_FILTER_WORDS, MAX_FILTER_WORDS))
    ddl = "word long, bits long"
    schema = arrow_schema(ddl)

    def compute_bit_positions(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_indices, masks = bloom.get_bit_positions(
                batch["key"].to_numpy().view(np.uint64), n_words
            )
            yield build_record_batch(schema, word_indices, masks.view(np.int64))

    word_bits = (
        windows.select("key")
        .mapInArrow(compute_bit_positions, ddl)
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
        .toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[word_bits["word"].to_numpy()] = word_bits["bits"].to_numpy()
    return words.view(np.uint64)


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per matching (document, item) pair, using the alignment with the highest coverage.

    `benchmark` has `item_id` and `text`. The result has `doc_id`, `text_hash`, `item_id`, `n_matched` (matched token
    count), `coverage` (fraction of the item matched), `verbatim` (no slot value differs) and `consistency`. Matching
    ignores case and punctuation. Items are deduplicated by text, keeping the smallest id. Null and empty texts match
    nothing, duplicate rows count once, a null id is treated like any other id, and other columns are ignored.
    """
    distinct_items = benchmark.groupBy("text").agg(F.min("item_id").alias("doc_id"))
    widths = range(min(config.shortest_item, config.window), config.window + 1)
    item_windows = _extract_windows(
        select_with_text_hash(distinct_items),
        widths,
        lambda _, width, length: width == np.minimum(length, config.window),
    )
    item_windows = materialize_table(item_windows)
    n_windows, widths = item_windows.agg(count("*"), collect_set("width")).first()
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows, n_windows)
    )
    doc_windows = _extract_windows(
        select_with_text_hash(docs),
        widths,
        lambda keys, *_: bloom.contains(broadcast_filter.value, keys),
    )

    matches = (
        doc_windows.alias("doc")
        .join(item_windows.alias("item"), ["reading", "key", "width"])
        .selectExpr(
            "doc.doc_id",
            "doc.text_hash",
            "item.doc_id AS item_id",
            "struct(item.text_hash, reading, item.n_tokens, doc.place - item.place AS shift) AS alignment",
            "transform(item.slots, (v, i) -> struct(item.place + i AS at, v AS old, doc.slots[i] AS new)) AS tokens",
        )
    )
    # An alignment has at most as many windows as its item, regardless of document length or duplicate count.
    alignments = matches.groupBy("doc_id", "text_hash", "item_id", "alignment").agg(
        array_distinct(flatten(collect_set("tokens"))).alias("tokens")
    )
    # Exclude the item's trailing slot and leading number, which may have merged with the surrounding text.
    inner_slots = "filter(tokens, t -> t.old != 0 AND t.at < alignment.n_tokens - 1 AND (t.at > 0 OR t.old % 2 != 0))"
    scored = alignments.withColumn(
        "bound",
        expr(f"array_distinct(transform({inner_slots}, t -> struct(t.old, t.new)))"),
    )
    scored = scored.selectExpr(
        "doc_id",
        "text_hash",
        "item_id",
        "size(tokens) AS n_matched",
        "size(tokens) / alignment.n_tokens AS coverage",
        "forall(bound, slot -> slot.old = slot.new) AS verbatim",
        "coalesce(try_divide(size(array_distinct(bound.old)), size(bound)), 1) AS consistency",
    )
    has_min_overlap = (col("n_matched") >= config.enough_tokens) | (
        col("coverage") >= config.enough_share
    )
    is_consistent = col("consistency") >= config.min_consistency
    candidates = (
        scored.filter(has_min_overlap)
        .groupBy("doc_id", "text_hash", "item_id")
        .agg(
            F.max(
                when(
                    is_consistent,
                    struct("coverage", "verbatim", "consistency", "n_matched"),
                )
            ).alias("best"),
            F.max(when(is_consistent, 0).otherwise(col("coverage"))).alias("refuted"),
            bool_or("verbatim").alias("quoted"),
        )
    )
    # If an inconsistent alignment covers more than the best consistent one, require a verbatim match.
    return candidates.filter("quoted OR best.coverage >= refuted").select(
        "doc_id", "text_hash", "item_id", "best.*"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Flag documents that contain a benchmark item, returning one row per input row.

    The result has `doc_id`, `contaminated` and `n_items`, plus `item_id`, `coverage` and `verbatim` for the item with
    the highest coverage. Ties prefer a verbatim match, then the smallest id. The last three columns are null for a
    clean document. With an empty benchmark, all documents are clean.
    """
    best_match = F.min(
        struct(-col("coverage"), ~col("verbatim"), "item_id", "coverage", "verbatim")
    ).alias("best")
    matches = find_benchmark_items(docs, benchmark, config)
    matches_by_doc = matches.groupBy("doc_id", "text_hash").agg(
        count("*").alias("n"), best_match
    )
    return join_group_columns(
        select_with_text_hash(docs), matches_by_doc, ["doc_id", "text_hash"], "left"
    ).selectExpr(
        "doc_id",
        "n IS NOT NULL AS contaminated",
        "coalesce(n, 0) AS n_items",
        "best.item_id",
        "best.coverage",
        "best.verbatim",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows matched by `find_benchmark_items`, preserving all columns."""
    return exclude_documents(docs, find_benchmark_items(docs, benchmark, config))
