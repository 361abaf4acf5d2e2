"""Approximate nearest neighbours by cosine, with multiprobe cross-polytope hashing.

A pseudo-rotation (three rounds of random signs and a fast Hadamard transform) turns a unit vector, and its hash is
the nearest signed axis. Every table stores each vector under its hash; a query probes its own bucket and the next
most promising ones of every table, and what it finds there is ranked by exact cosine.
After Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, "Practical and Optimal LSH for Angular Distance" (2015).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from tablewright.llm.arrays import (
    arrow_schema,
    build_record_batch,
    combine_hashes,
    split_batches,
    find_run_starts,
    build_arrow_table,
)
from tablewright.operators.ranking import top_k
from tablewright.operators.tiles import cogroup_tiles, compute_salt_counts
from tablewright.runtime import materialize, materialize_table, get_shuffle_partitions

TILE_VECTORS = 2048
MAX_DEPTH = 3
MAX_PROBES = 512
# Shuffling one probe takes about as long as this many exact comparisons inside a tile.
PROBE_COST = 1000
_ROUNDS = 3
_CHUNK_VALUES = 1 << 17


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """The orthonormal fast Walsh-Hadamard transform of each column, whose length is a power of two."""
    size = len(columns)
    result = columns / math.sqrt(len(columns))
    for level in range(size.bit_length() - 1):
        halves = result.reshape(size >> (level + 1), 2, -1)
        result = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return result.reshape(columns.shape)


@dataclass(frozen=True)
class CrossPolytopeIndex:
    """`tables` hash tables over `axes` dimensions. A bucket joins `depth` hashes, and a query opens `probes` a table.

    `recall` is the share of true neighbours that these settings found when they were tuned.
    """

    axes: int
    tables: int = 16
    depth: int = 1
    probes: int = 1
    seed: int = 0
    recall: float | None = None

    def rotate(self, columns: np.ndarray, table: int, level: int) -> np.ndarray:
        """Apply the pseudo-rotation of one hash to each column."""
        for signs in np.random.default_rng([self.seed, table, level]).choice(
            [-1.0, 1.0], (_ROUNDS, self.axes, 1)
        ):
            columns = hadamard_transform(columns * signs)
        return columns

    def buckets(self, vectors: pa.Array, probes: int) -> np.ndarray:
        """Per vector and table, the `probes` most promising buckets, starting with the vector's own."""
        rows, sizes = _to_padded_matrix(vectors, self.axes)
        columns = np.ascontiguousarray(
            (rows / np.linalg.norm(rows, axis=1, keepdims=True)).T
        )
        per_table = []
        for table in range(self.tables):
            keys = combine_hashes(sizes.astype(np.uint64), table)[:, None]
            costs = np.zeros((len(rows), 1))
            for level in range(self.depth):
                turned = self.rotate(columns, table, level).T
                signed = np.hstack([turned, -turned])
                axes, gaps = _select_lowest_costs(
                    (signed.max(axis=1, keepdims=True) - signed) ** 2, probes
                )
                # Both lists are sorted, so the i-th of one with the j-th of the other has i * j pairs at or before it.
                i, j = np.nonzero(
                    np.outer(np.arange(keys.shape[1]) + 1, np.arange(axes.shape[1]) + 1)
                    <= probes
                )
                best, costs = _select_lowest_costs(costs[:, i] + gaps[:, j], probes)
                axes = np.take_along_axis(axes, j[best], axis=1).astype(np.uint64)
                keys = combine_hashes(np.take_along_axis(keys, i[best], axis=1), axes)
            per_table.append(keys)
        return np.stack(per_table, axis=1).view(np.int64)


def _select_lowest_costs(
    costs: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    order = (
        costs.argmin(axis=1)[:, None]
        if count == 1
        else np.argsort(costs, axis=1, kind="stable")[:, :count]
    )
    return order, np.take_along_axis(costs, order, axis=1)


def _to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Zero-padded rows and their true lengths. Scaling by a power of two is exact and keeps squares finite."""
    sizes = pc.list_value_length(vectors).to_numpy()
    rows = np.zeros((len(sizes), width or sizes.max()))
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1]), sizes


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    rows = vectors.select(col("vec_id").cast("long"), "embedding")
    return rows.where(
        f"vec_id IS NOT NULL AND {finite} AND exists(embedding, x -> x != 0)"
    )


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Each vector under its `k + 1` smallest ids. Copies tie and the smaller id wins, so no list can hold another."""
    return top_k(vectors.distinct(), ["vec_id"], k + 1, ["embedding"]).drop("rank")


def _assign_buckets(
    vectors: DataFrame, index: CrossPolytopeIndex, probes: int
) -> DataFrame:
    struct = vectors.withColumn("buckets", lit(None).cast("array<long>")).schema
    schema = to_arrow_schema(struct)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in split_batches(batches, _CHUNK_VALUES // probes, "embedding"):
            keys = index.buckets(piece["embedding"], probes).reshape(piece.num_rows, -1)
            yield build_record_batch(schema, *piece.columns, list(keys))

    hashed = materialize_table(vectors.mapInArrow(run, struct))
    return hashed.select("vec_id", "embedding", explode("buckets").alias("bucket"))


def _top_k_by_cosine(
    query_ids: np.ndarray, left: np.ndarray, ids: np.ndarray, right: np.ndarray, k: int
) -> Iterator[tuple]:
    """For each query, a row of `left`: its id, and the ids and cosines of its `k` nearest rows of `right`."""
    left_norms = np.sqrt((left * left).sum(axis=1))
    right_norms = np.sqrt((right * right).sum(axis=1))
    rough = left @ right.T / np.outer(left_norms, right_norms)
    needed = min(len(ids), k + 1 + len(ids) - len(np.unique(ids)))
    close = (rough >= np.partition(rough, -needed, axis=1)[:, [-needed]] - 1e-9) & (
        query_ids[:, None] != ids
    )
    for row, query_id in enumerate(query_ids.tolist()):
        near = close[row].nonzero()[0]
        # A matrix product rounds by position. Summed row by row, a pair gets the same score in every tile.
        scores = (right[near] * left[row]).sum(axis=1) / (
            right_norms[near] * left_norms[row]
        )
        best: dict[int, float] = {}
        for at in np.lexsort((ids[near], -scores))[:needed]:
            best.setdefault(int(ids[near[at]]), float(scores[at]))
        yield from ((query_id, *pair) for pair in list(best.items())[:k])


def _rerank(queries: DataFrame, vectors: DataFrame, k: int, cell: Column) -> DataFrame:
    """Each query's best `k` among the vectors that share a `bucket` with it. Only the best of a tile leave it.

    `cell` says which buckets travel together. Large cells are cut into tiles.
    """
    ddl = "query_id long, vec_id long, score double"
    schema = arrow_schema(ddl)

    def by_bucket(rows: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        rows = rows.sort_by("bucket")
        buckets, ids, (matrix, sizes) = (
            rows["bucket"].to_numpy(),
            rows["vec_id"].to_numpy(),
            _to_padded_matrix(rows["embedding"]),
        )
        starts = find_run_starts(buckets).tolist()
        return {
            buckets[a]: (ids[a:b], matrix[a:b, : sizes[a]])
            for a, b in zip(starts, [*starts[1:], len(ids)])
        }

    def best_in_tile(asking: pa.Table, stored: pa.Table) -> pa.Table:
        found = []
        if asking.num_rows and stored.num_rows:
            asked, held = by_bucket(asking), by_bucket(stored)
            found = [
                pair
                for key in asked.keys() & held.keys()
                for pair in _top_k_by_cosine(*asked[key], *held[key], k)
            ]
        return (
            build_arrow_table(schema, *zip(*found)) if found else schema.empty_table()
        )

    queries = queries.withColumn("cell", cell)
    vectors = vectors.withColumn("cell", cell)
    counts = compute_salt_counts(queries, vectors, "cell", lit(1 / TILE_VECTORS))
    met = cogroup_tiles(queries, vectors, counts, "cell", "vec_id").applyInArrow(
        best_in_tile, ddl
    )
    pairs = met.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return top_k(pairs, [desc("score"), "vec_id"], k, ["query_id"]).select(
        "query_id", "rank", "vec_id", "score"
    )


def find_exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5
) -> DataFrame:
    """What `nearest_neighbours` approximates, found by comparing the queries with all vectors, block by block."""
    queries, vectors = (
        _filter_valid_vectors(side).withColumn("bucket", F.size("embedding"))
        for side in (queries, vectors)
    )
    return _rerank(queries, vectors, k, col("bucket"))


def tune_index(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.98,
    tables: int = 16,
    sample: int = 200,
) -> CrossPolytopeIndex:
    """The cheapest depth and number of probes that find a share `recall` of the true `k` neighbours.

    The truth is found by brute force for at most `sample` queries, picked by a hash of their id. Buckets get
    finer as the table grows, and data without structure gets more probes than data with tight clusters.
    """
    vectors = _filter_valid_vectors(vectors)
    count, longest = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    index = CrossPolytopeIndex(1 << ((longest or 1) - 1).bit_length(), tables)
    asked = materialize(
        _filter_valid_vectors(queries)
        .orderBy(xxhash64("vec_id"), "embedding")
        .limit(sample)
    )
    truth = find_exact_neighbours(vectors, asked, k).join(
        asked.toDF("query_id", "query"), "query_id"
    )
    truth = truth.join(vectors, "vec_id").where("size(query) = size(embedding)")
    truth = truth.orderBy("query_id", "rank").limit(sample * k).toArrow()
    if not truth.num_rows:
        return index

    # At depth 1 all buckets may be probed, which always suffices. A deeper index is tried only as far as it is cheaper.
    lowest_cost = None
    for depth in range(1, MAX_DEPTH + 1):
        trial, probe_cost = (
            replace(index, depth=depth),
            PROBE_COST + count / (2 * index.axes) ** depth,
        )
        limit = (
            min(int(lowest_cost / probe_cost), MAX_PROBES)
            if lowest_cost
            else 2 * index.axes
        )
        needed = np.concatenate(
            [
                _count_required_probes(trial, pairs, limit)
                for pairs in truth.to_batches(256)
                if len(pairs)
            ]
        )
        probes = int(np.quantile(needed, recall, method="inverted_cdf"))
        if probes <= limit:
            index = replace(
                trial, probes=probes, recall=float(np.mean(needed <= probes))
            )
            lowest_cost = probes * probe_cost
    return index


def _count_required_probes(
    index: CrossPolytopeIndex, pairs: pa.RecordBatch, limit: int
) -> np.ndarray:
    """After how many probes a table each query meets its neighbour; `limit + 1` if it never does."""
    hits = (
        index.buckets(pairs["query"], limit) == index.buckets(pairs["embedding"], 1)
    ).any(axis=1)
    return np.where(hits.any(axis=1), hits.argmax(axis=1), limit) + 1


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    index: CrossPolytopeIndex | None = None,
) -> DataFrame:
    """The `k` nearest vectors found for each query: `query_id`, `rank` from 1, `vec_id` and the exact cosine `score`.

    Both tables have `vec_id` and `embedding`; other columns are ignored. Without an `index`, one is tuned.
    A query never finds its own id, and ties go to the smaller id. Rows with a null id, and vectors that are null,
    empty, zero or hold a null or non-finite value take no part. Only vectors of equal length are compared. A
    repeated id counts once, with its best score. A query whose probes find fewer than `k` is compared with all
    vectors, so a list is short only when the table is. Empty tables give no rows.
    """
    queries = _filter_valid_vectors(queries)
    vectors = materialize_table(
        _limit_duplicate_vectors(_filter_valid_vectors(vectors), k)
    )
    index = index or tune_index(vectors, queries, k)
    fits = F.size("embedding") <= index.axes
    probes = _assign_buckets(queries.where(fits), index, index.probes)
    stored = _assign_buckets(vectors.where(fits), index, 1)
    cells = (
        get_shuffle_partitions(vectors.sparkSession)
        + 2 * stored.count() // TILE_VECTORS
    )
    found = materialize(_rerank(probes, stored, k, pmod("bucket", cells)))
    served = found.where(col("rank") == k).select("query_id")
    short = queries.join(served.toDF("vec_id"), "vec_id", "left_anti")
    if short.isEmpty():
        return found
    return found.join(served, "query_id", "left_semi").union(
        find_exact_neighbours(vectors, materialize(short), k)
    )
