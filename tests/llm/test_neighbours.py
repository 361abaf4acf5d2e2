import numpy as np
import pyarrow as pa

from tablewright.llm import neighbours
from tablewright.llm.jobs import embedding_neighbours
from tablewright.llm.neighbours import (
    CrossPolytopeIndex,
    find_exact_neighbours,
    hadamard_transform,
    find_nearest_neighbours,
    tune_index,
)
from tablewright.llm.tables import read_corpus
from tablewright.operators.tiles import cogroup_tiles
from tablewright.runtime import create_local_df
from tests.support import assert_rows


def table(spark, rows):
    return create_local_df(
        spark, rows, "vec_id long, embedding array<double>"
    ).selectExpr("*", "1 bucket", "2 score", "3 rank")


def brute_force_neighbours(vectors: dict, query_ids, k: int = 5) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    results = []
    for query_id in query_ids:
        scores = (unit_vectors * unit_vectors[ids == query_id]).sum(axis=1)
        nearest = [idx for idx in np.lexsort((ids, -scores)) if ids[idx] != query_id][
            :k
        ]
        results += [
            (query_id, rank, int(ids[idx]), float(scores[idx]))
            for rank, idx in enumerate(nearest, 1)
        ]
    return results


def test_hadamard_transform_matches_hadamard_matrix():
    matrix = np.ones((1, 1))
    for _ in range(4):
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    assert np.allclose(hadamard_transform(np.eye(16)), matrix / 4)


def test_rotation_preserves_angles_and_first_probe_is_own_bucket():
    vectors = np.random.default_rng(0).normal(size=(30, 16))
    index = CrossPolytopeIndex(16, tables=3, depth=2)
    rotated = index.rotate(vectors.T, 1, 0)
    assert np.allclose(rotated.T @ rotated, vectors @ vectors.T)
    probes = index.buckets(pa.array(vectors.tolist()), 6)
    assert (
        probes[:, :, :1] == index.buckets(pa.array((vectors * 7).tolist()), 1)
    ).all()
    assert all(len(set(keys.ravel())) == 18 for keys in probes)


def test_search_on_sample_data_has_high_recall_and_exact_scores(spark, data_dir):
    vectors = dict(
        read_corpus(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    query_ids = [vec_id for vec_id in vectors if vec_id % 50 == 0]
    exact = {
        (query_id, vec_id): (rank, score)
        for query_id, rank, vec_id, score in brute_force_neighbours(
            vectors, query_ids, len(vectors)
        )
    }
    result_df = embedding_neighbours(spark, data_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    rows = result_df.collect()
    assert sorted(row[:2] for row in rows) == [
        (query_id, rank) for query_id in sorted(query_ids) for rank in range(1, 6)
    ]
    assert all(
        abs(row.score - exact[row.query_id, row.vec_id][1]) < 1e-12 for row in rows
    )
    assert np.mean([exact[row.query_id, row.vec_id][0] <= 5 for row in rows]) >= 0.9


def test_tuned_index_generalises_to_other_queries_and_breaks_ties_by_id(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(300, 32)).repeat(15, axis=0) + 0.4 * rng.normal(
        size=(4500, 32)
    )
    vectors = dict(enumerate([*points.tolist(), *[[1.0] * 32] * 2500]))
    vectors_df = table(spark, vectors.items()).repartition(4)
    queries_df = vectors_df.filter("vec_id % 25 = 0")
    index = tune_index(vectors_df, queries_df, tables=8, sample=60)
    assert index.recall >= 0.98 and index.probes <= 4
    actual = find_nearest_neighbours(vectors_df, queries_df, index=index).collect()
    expected = brute_force_neighbours(vectors, range(0, 7000, 25))
    assert len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) >= 0.9 * len(expected)
    assert [row.vec_id for row in sorted(actual) if row.query_id == 4500] == [
        4501,
        4502,
        4503,
        4504,
        4505,
    ]


def test_duplicate_vectors_avoid_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []

    def spy_cogroup_tiles(probes, targets, counts, key, member):
        pair_counts.append(
            probes.select("bucket").join(targets.select("bucket"), "bucket").count()
        )
        return cogroup_tiles(probes, targets, counts, key, member)

    monkeypatch.setattr(neighbours, "cogroup_tiles", spy_cogroup_tiles)
    vectors = dict.fromkeys(range(3000), [3.0, 4.0])
    vectors_df = table(spark, vectors.items())
    result_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 3 = 0"),
        index=CrossPolytopeIndex(2, tables=1),
    )
    assert_rows(result_df, brute_force_neighbours(vectors, range(0, 3000, 3)))
    assert pair_counts == [1000 * 6]


def test_bucket_spanning_multiple_tiles_matches_brute_force(spark):
    cluster = [1.0, 2.0, 3.0, 4.0] + 1e-2 * np.random.default_rng(2).normal(
        size=(5000, 4)
    )
    vectors = dict(enumerate(cluster.tolist()))
    index = CrossPolytopeIndex(4, tables=2)
    assert np.unique(index.buckets(pa.array(cluster.tolist()), 1), return_counts=True)[
        1
    ].max() == len(cluster)
    vectors_df = table(spark, vectors.items())
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 100 = 0"), index=index
    )
    assert_rows(result_df, brute_force_neighbours(vectors, range(0, 5000, 100)))


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_rows = [
        (10, None),
        (11, []),
        (12, [0.0, 0.0]),
        (13, [1.0, None]),
        (14, [np.nan, 1.0]),
        (15, [-np.inf, 1.0]),
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 0.0]),
        (2, [1e300, 0.0]),
        (2, [1e300, 0.0]),
        (4, [-1e-300, 0.0]),
    ]
    vectors_df = table(
        spark, [*invalid_rows, *valid_rows, (None, [1.0, 0.0]), (16, [1.0, 0.0, 0.0])]
    )
    queries_df = vectors_df.filter("vec_id = 0 OR vec_id >= 10")
    expected = [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 4, -1.0)]
    assert_rows(
        find_nearest_neighbours(
            vectors_df, queries_df, index=CrossPolytopeIndex(4, tables=1)
        ),
        expected,
    )
    assert_rows(find_exact_neighbours(vectors_df, queries_df), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_nearest_neighbours(table(spark, []), table(spark, [])).count() == 0
