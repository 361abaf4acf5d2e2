"""Near-duplicate detection using LSH banding of HyperMinHash sketches and exact verification.

Two documents are linked if they share a band, pass the estimated similarity filter, and meet the threshold on their
full shingle sets. Only connected components are needed, so pairs are never enumerated and connected pairs are skipped:

1. Deduplicate documents with identical shingle sets.
2. Assign each document that shares a band to one cell, and cluster within it. Large cells are salted into slices,
   then clustered again with one representative per group. This handles many near-identical copies in linear time.
3. Where a band still spans several groups, compare the documents outside its largest group with all others in the
   band, tile by tile, so that no edge is lost. If there are many, as with shared boilerplate, an exact bound first
   prunes the documents that have too many unique shingles to match any of the others.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, count, desc, explode, struct

from tablewright.llm import hyperminhash
from tablewright.llm.arrays import (
    arrow_schema,
    map_texts,
    find_run_starts,
    serialize_by_shard,
    split_words,
    deserialize_arrays,
    build_arrow_table,
    hash_windows,
)
from tablewright.llm.components import connected_components
from tablewright.llm.tables import select_id_and_text
from tablewright.operators.ranking import top_k
from tablewright.operators.tiles import (
    cogroup_tiles,
    salt_bucket_count,
    salt_bucket_id,
    compute_salt_counts,
)
from tablewright.runtime import repartition_for_fan_out, materialize, materialize_table

_EDGE_SCHEMA = "doc_id long, root long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked when the Jaccard similarity of their `words`-word shingles is at least `percent`.

    Each slice holds about `slice_documents` documents or `slice_shingles` shingles, and a task holds two slices.
    These two sizes do not affect the result.
    """

    words: int = 5
    percent: int = 80
    slice_documents: int = 512
    slice_shingles: int = 1 << 20

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and a similarity above 0 and up to 100 percent."
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = split_words(pc.ascii_lower(texts))
        word_hashes = words.hashes()
        hashes, starts = hash_windows(word_hashes, words.rows, self.words)
        word_offsets = np.searchsorted(words.rows, np.arange(1, len(texts)))
        shingle_offsets = starts.searchsorted(word_offsets)
        sets = []
        for doc_words, shingles in zip(
            np.split(word_hashes, word_offsets), np.split(hashes, shingle_offsets)
        ):
            if 0 < len(doc_words) < self.words:
                shingles = hash_windows(
                    doc_words, np.zeros(len(doc_words)), len(doc_words)
                )[0]
            shingles = np.sort(shingles)
            sets.append(
                np.concatenate(
                    [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
                )
            )
        return sets

    def bands(self, sketches: np.ndarray) -> np.ndarray:
        """Return the LSH band keys of each sketch."""
        return hyperminhash.bands(
            sketches, hyperminhash.choose_band_width(self.percent / 100)
        )

    def confirms(self, one: np.ndarray, candidates: list[np.ndarray]) -> np.ndarray:
        """Return a mask of the candidate sets whose exact Jaccard similarity to `one` meets the threshold."""
        sizes = np.array([len(candidate) for candidate in candidates])
        shingles = np.concatenate(candidates)
        is_shared = one[one.searchsorted(shingles).clip(max=len(one) - 1)] == shingles
        intersection_sizes = np.add.reduceat(
            is_shared, np.cumsum(sizes) - sizes, dtype=np.int64
        )
        return 100 * intersection_sizes >= self.percent * (
            len(one) + sizes - intersection_sizes
        )

    def share_of_slice(self) -> Column:
        """Return the fraction of a slice's capacity that a document uses."""
        return 1 / self.slice_documents + col("n_shingles") / self.slice_shingles


def _build_sketches(shingle_sets: list[np.ndarray]) -> np.ndarray:
    row_indices = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )
    return hyperminhash.compute_registers(
        np.concatenate(shingle_sets), row_indices, len(shingle_sets)
    )


def _link(
    rows: pa.Table, probes: np.ndarray, targets: np.ndarray, config: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the groups of matching probes and targets, and return each distinct `root` with its new root.

    Documents with the most band collisions are processed first and supply the merged group's root, since they tend to
    match all of its members.
    """
    sets = deserialize_arrays(rows["shingles"], np.uint64)
    sizes = np.array([len(shingles) for shingles in sets])
    sketches = _build_sketches(sets)
    bands = config.bands(sketches)
    _, band_indices, band_counts = np.unique(
        bands, return_inverse=True, return_counts=True
    )
    order = np.lexsort(
        (rows["root"].to_numpy(), -band_counts[band_indices].sum(axis=1))
    )
    roots = rows["root"].to_numpy()[order]
    distinct_roots, first_indices = np.unique(roots, return_index=True)
    group_ids = first_indices[distinct_roots.searchsorted(rows["root"].to_numpy())]
    for row in order[probes[order]]:
        targets[row] = False
        passes_size_filter = 100 * np.minimum(
            sizes, sizes[row]
        ) >= config.percent * np.maximum(sizes, sizes[row])
        candidates = np.flatnonzero(
            targets & passes_size_filter & (group_ids != group_ids[row])
        )
        candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
        if len(candidates):
            candidates = candidates[
                hyperminhash.may_reach_threshold(
                    sketches[row], sketches[candidates], config.percent / 100
                )
            ]
        if len(candidates):
            merged_ids = group_ids[
                np.r_[
                    row,
                    candidates[
                        config.confirms(sets[row], [sets[i] for i in candidates])
                    ],
                ]
            ]
            group_ids[np.isin(group_ids, merged_ids)] = merged_ids.min()
    return distinct_roots, roots[group_ids[order[first_indices]]]


def _cluster_within_cells(
    shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Cluster the documents within each cell and return the `root` of every `doc_id`."""
    schema = arrow_schema(f"{_EDGE_SCHEMA}, again boolean")

    def cluster_slice(rows: pa.Table) -> pa.Table:
        ids, roots = _link(
            rows, np.ones(len(rows), bool), np.ones(len(rows), bool), config
        )
        # Only roots of multi-document groups enter the next pass, so each pass at least halves the document count.
        return build_arrow_table(
            schema,
            ids,
            roots,
            np.isin(ids, roots[ids != roots]) & (rows["slices"][0].as_py() > 1),
        )

    salt_counts = shingle_sets.groupBy("cell").agg(
        salt_bucket_count(config.share_of_slice()).alias("slices")
    )
    salted = shingle_sets.join(
        materialize(salt_counts.filter("slices > 1")), "cell", "left"
    ).fillna(1, ["slices"])
    salted = salted.withColumns(
        {"slice": salt_bucket_id("doc_id", "slices"), "root": col("doc_id")}
    )
    grouped = repartition_for_fan_out(salted, "cell", "slice").groupBy("cell", "slice")
    clustered = materialize(
        grouped.applyInArrow(cluster_slice, f"{_EDGE_SCHEMA}, again boolean")
    )
    root_ids = clustered.filter("again").select("doc_id")
    if root_ids.count() == 0:
        return clustered.drop("again")
    parents = _cluster_within_cells(
        materialize(shingle_sets.join(root_ids, "doc_id", "left_semi")), config
    ).toDF("root", "higher")
    return materialize(
        clustered.join(parents, "root", "left").selectExpr(
            "doc_id", "coalesce(higher, root) AS root"
        )
    )


def _find_isolated_docs(
    members: DataFrame, counts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the `hub` and `doc_id` of documents that share too few shingles with the rest of a hub to match in it."""
    payload_ddl = "hub long, shard int, parcel binary"
    unique_count_ddl = "hub long, doc_id long, own long"
    payload_schema = arrow_schema(payload_ddl)
    unique_count_schema = arrow_schema(unique_count_ddl)
    entry_dtype = np.dtype(
        [("shingle", np.uint64), ("owner", np.int64), ("alone", bool)]
    )

    def deduplicate_shingles(entries: np.ndarray) -> np.ndarray:
        entries = entries[np.argsort(entries["shingle"])]
        starts = find_run_starts(entries["shingle"])
        distinct = entries[starts]
        distinct["alone"] &= np.diff(np.r_[starts, len(entries)]) == 1
        return distinct

    def shard_shingles(rows: pa.Table) -> pa.Table:
        shingle_sets = deserialize_arrays(rows["shingles"], np.uint64)
        entries = np.ones(sum(map(len, shingle_sets)), entry_dtype)
        entries["shingle"] = np.concatenate(shingle_sets)
        entries["owner"] = np.repeat(
            rows["doc_id"].to_numpy(), [len(shingles) for shingles in shingle_sets]
        )
        entries = deduplicate_shingles(entries)
        shards, payloads = serialize_by_shard(
            entries, entries["shingle"], rows["target_slices"][0].as_py()
        )
        return build_arrow_table(
            payload_schema, [rows["hub"][0].as_py()] * len(shards), shards, payloads
        )

    def count_unique_shingles(payloads: pa.Table) -> pa.Table:
        entries = deduplicate_shingles(
            np.concatenate(deserialize_arrays(payloads["parcel"], entry_dtype))
        )
        doc_ids, unique_counts = np.unique(
            entries["owner"][entries["alone"]], return_counts=True
        )
        return build_arrow_table(
            unique_count_schema,
            [payloads["hub"][0].as_py()] * len(doc_ids),
            doc_ids,
            unique_counts,
        )

    salted = members.join(counts, "hub").withColumn(
        "slice", salt_bucket_id("doc_id", "target_slices")
    )
    payloads = (
        repartition_for_fan_out(salted, "hub", "slice")
        .groupBy("hub", "slice")
        .applyInArrow(shard_shingles, payload_ddl)
    )
    unique_counts = payloads.groupBy("hub", "shard").applyInArrow(
        count_unique_shingles, unique_count_ddl
    )
    shingle_counts = unique_counts.unionByName(
        salted.select("hub", "doc_id", "n_shingles"), allowMissingColumns=True
    )
    is_isolated = 100 * (F.sum("n_shingles") - F.sum("own")) < config.percent * F.min(
        "n_shingles"
    )
    return (
        shingle_counts.groupBy("hub", "doc_id")
        .agg(is_isolated.alias("hopeless"))
        .filter("hopeless")
        .drop("hopeless")
    )


def _find_cross_group_edges(
    shingle_sets: DataFrame,
    seats: DataFrame,
    roots: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return verified edges between the roots of groups that still share a band."""
    roots_with_size = roots.join(materialize(roots.groupBy("root").count()), "root")
    band_members = materialize(
        seats.join(roots_with_size, "doc_id").select("band", "doc_id", "root", "count")
    )
    largest_group = F.max(struct("count", "root"))["root"].alias("hub")
    spans_groups = F.min("root") != F.max("root")
    hubs = materialize(
        band_members.groupBy("band")
        .agg(largest_group, spans_groups.alias("mixed"))
        .filter("mixed")
    )
    # Combine bands with the same largest group (the hub) to avoid shuffling a document once per band.
    members = band_members.join(hubs, "band").select("hub", "doc_id", "root").distinct()
    members = materialize_table(members.join(shingle_sets.drop("cell"), "doc_id"))

    salt_counts = compute_salt_counts(
        members.filter("root != hub"), members, "hub", config.share_of_slice()
    )
    skewed_hubs = salt_counts.filter("probe_slices > 1")
    if skewed_hubs.count():
        isolated_docs = materialize(_find_isolated_docs(members, skewed_hubs, config))
        members = materialize_table(
            members.join(isolated_docs, ["hub", "doc_id"], "left_anti")
        )
        salt_counts = compute_salt_counts(
            members.filter("root != hub"), members, "hub", config.share_of_slice()
        )
    schema = arrow_schema(_EDGE_SCHEMA)

    def link_tile(probes: pa.Table, targets: pa.Table) -> pa.Table:
        if not probes.num_rows or not targets.num_rows:
            return schema.empty_table()
        sides = [side.select(["root", "shingles"]) for side in (probes, targets)]
        rows = pa.concat_tables(sides, promote_options="default")
        is_probe = np.arange(len(rows)) < len(probes)
        old_roots, new_roots = _link(rows, is_probe, ~is_probe, config)
        return build_arrow_table(
            schema, old_roots[old_roots != new_roots], new_roots[old_roots != new_roots]
        )

    return cogroup_tiles(
        members.filter("root != hub"), members, salt_counts, "hub", "doc_id"
    ).applyInArrow(link_tile, _EDGE_SCHEMA)


def _find_near_duplicate_edges(
    texts: DataFrame, distinct_docs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return enough verified edges among documents with distinct shingle sets to connect each near-duplicate group."""
    doc_bands = distinct_docs.select("doc_id", explode("bands").alias("band"))
    band_stats = doc_bands.groupBy("band").agg(
        F.min("doc_id").alias("first"), count("*").alias("members")
    )
    collisions = materialize(
        doc_bands.join(
            materialize(band_stats.filter("members > 1").drop("members")).hint("merge"),
            "band",
        )
    )
    cells = collisions.groupBy("doc_id").agg(F.min("first").alias("cell"))

    def compute_shingles(batch: pa.Array) -> list:
        sets = config.shingle_sets(batch)
        return [
            [len(shingles) for shingles in sets],
            [shingles.tobytes() for shingles in sets],
        ]

    # Full shingle sets are larger than the texts, so recompute them for the few candidates that need them.
    candidates = texts.join(cells.hint("shuffle_hash"), "doc_id").distinct()
    shingle_sets = materialize_table(
        map_texts(
            candidates, compute_shingles, "n_shingles long, shingles binary"
        ).filter("n_shingles > 0")
    )
    roots = _cluster_within_cells(shingle_sets, config)
    return roots.union(
        materialize(_find_cross_group_edges(shingle_sets, collisions, roots, config))
    )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row to a near-duplicate group, returning `doc_id`, `n_shingles`, `component_id` and `kept`.

    `component_id` is the smallest id in the connected component, and `kept` is true for the document with that id.

    Text is split on ASCII whitespace, with A to Z lower-cased. A text with fewer words than a shingle forms a single
    shingle. Null texts and texts without words match nothing. Shingles are identified by 64-bit hashes. There are no
    false positives, and the false negative rate per edge is at most `hyperminhash.MAX_MISS_RATE`.

    Rows that share an id count as one document, with the edges of all their texts. A row with a null id matches
    nothing and is kept with a null component. Other columns are ignored, and empty input returns no rows.
    """

    def sketch_batch(batch: pa.Array) -> list:
        sets = config.shingle_sets(batch)
        fingerprints = [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]
        return [
            [len(shingles) for shingles in sets],
            fingerprints,
            list(config.bands(_build_sketches(sets))),
        ]

    texts = select_id_and_text(docs)
    sketches = materialize_table(
        map_texts(
            texts,
            sketch_batch,
            "n_shingles long, fingerprint binary, bands array<long>",
        )
    )
    valid_docs = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    distinct_docs = valid_docs.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), any_value("bands").alias("bands")
    )
    distinct_docs = materialize_table(distinct_docs)
    exact_edges = valid_docs.join(
        distinct_docs.selectExpr("fingerprint", "doc_id AS root"), "fingerprint"
    ).select("doc_id", "root")
    components = connected_components(
        exact_edges.union(_find_near_duplicate_edges(texts, distinct_docs, config))
    )
    return sketches.join(
        components.toDF("doc_id", "root"), "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group from `find_near_duplicate_groups`, with all its columns.

    If several rows share that id, the one whose text sorts last is kept. All rows with a null id are kept.
    """
    duplicate_ids = (
        find_near_duplicate_groups(docs, config).filter("NOT kept").select("doc_id")
    )
    rows = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), struct("*").alias("row")
    )
    canonical_rows = rows.join(
        duplicate_ids.hint("shuffle_hash"), "doc_id", "left_anti"
    )
    return (
        top_k(canonical_rows, [desc("row.text")], 1, ["doc_id"])
        .select("row.*")
        .union(docs.filter("doc_id IS NULL"))
    )
