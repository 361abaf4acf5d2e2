import math
import random
from itertools import combinations

import numpy as np
import pytest

from tablewright.llm import hyperminhash, near_duplicates
from tablewright.llm.arrays import mix64
from tablewright.llm.components import connected_components
from tablewright.llm.jobs import DUPLICATE_GROUPS_SQL, duplicate_groups
from tablewright.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tablewright.operators.tiles import cogroup_tiles
from tablewright.runtime import create_local_df
from tests.llm.support import make_corpus, random_words, words_of
from tests.support import assert_rows, run_sql


def brute_force_duplicates(texts, shingle_size: int) -> list[tuple]:
    shingles = [
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(1, len(words) - shingle_size + 1))
        }
        - {()}
        for words in map(words_of, texts)
    ]
    group_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            group_ids[a] != group_ids[b]
            and shingles[a]
            and 100 * len(shingles[a] & shingles[b])
            >= 80 * len(shingles[a] | shingles[b])
        ):
            min_id, max_id = sorted((group_ids[a], group_ids[b]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (doc_id, len(shingles[doc_id]), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id in range(len(texts))
    ]


def apply_random_edits(words: list[str], seed: int, n_edits: int) -> list[str]:
    replacements = dict(
        zip(
            random.Random(seed).sample(range(len(words)), n_edits),
            random_words(seed, n_edits),
        )
    )
    return [replacements.get(i, word) for i, word in enumerate(words)]


def test_sample_corpus_groups_match_sql_definition(spark, data_dir):
    assert_rows(
        duplicate_groups(spark, data_dir),
        run_sql(DUPLICATE_GROUPS_SQL, data_dir).fetchall(),
    )


def test_clusters_chains_and_threshold_cases_match_brute_force_with_small_slices(spark):
    base_words = random_words(1, 100)
    boilerplate = random_words(2, 80)
    chain_words = random_words(3, 400)
    cluster_docs = [apply_random_edits(base_words, 100 + i, i % 11) for i in range(220)]
    boilerplate_docs = [
        boilerplate + random_words(1000 + i, 8 + i % 30) for i in range(160)
    ]
    chain_docs = [chain_words[start : start + 100] for start in range(0, 300, 10)]
    threshold_docs = [list("abcde"), list("abcdef"), list("klmn"), list("klmno")]
    texts = [
        " ".join(words)
        for words in cluster_docs + boilerplate_docs + chain_docs + threshold_docs
    ] + ["One", "one ", "", " ", None]
    random.Random(0).shuffle(texts)
    groups_df = find_near_duplicate_groups(
        make_corpus(spark, texts), SimilarityConfig(words=2, slice_documents=24)
    )
    assert_rows(groups_df, brute_force_duplicates(texts, 2))


def test_large_cluster_and_shared_boilerplate_yield_few_candidate_pairs(
    spark, monkeypatch
):
    base_words = random_words(1, 200)
    boilerplate = random_words(2, 140)
    pair_counts = []

    def cogroup_tiles_spy(probes, targets, counts, key, member):
        pair_counts.append(probes.select(key).join(targets.select(key), key).count())
        return cogroup_tiles(probes, targets, counts, key, member)

    monkeypatch.setattr(near_duplicates, "cogroup_tiles", cogroup_tiles_spy)
    cluster_docs = [apply_random_edits(base_words, 100 + i, 1) for i in range(2000)]
    boilerplate_docs = [boilerplate + random_words(5000 + i, 60) for i in range(2000)]
    groups_df = find_near_duplicate_groups(
        make_corpus(spark, map(" ".join, cluster_docs + boilerplate_docs)),
        SimilarityConfig(slice_documents=64),
    )
    assert all(
        row.component_id == (0 if row.doc_id < 2000 else row.doc_id)
        for row in groups_df.collect()
    )
    assert sum(pair_counts) < math.comb(4000, 2) / 1000


def test_deduplication_keeps_one_row_per_group_for_edge_cases(spark):
    long_doc = random_words(4, 150_000)
    retained_rows = [
        (1, " ".join(long_doc)),
        (5, "short one"),
        (7, None),
        (8, None),
        (9, ""),
        (None, "short one"),
    ]
    shared_prefix_row = (3, " ".join(long_doc[:50_000] + random_words(5, 100_000)))
    docs_df = make_corpus(
        spark,
        [
            *retained_rows,
            shared_prefix_row,
            (2, " ".join(apply_random_edits(long_doc, 6, 500))),
            (5, "short one"),
            (6, "Short\nONE"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"), [*retained_rows, shared_prefix_row]
    )


def test_empty_table_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_corpus(spark, [])).count() == 0


@pytest.mark.parametrize("size", [10, 400, 50_000])
def test_sketches_estimate_jaccard_across_set_sizes(size):
    hashes = mix64(
        np.r_[np.arange(size), np.arange(size // 10, size + size // 10)].astype(
            np.uint64
        )
        + 1
    )
    sketches = hyperminhash.compute_registers(hashes, np.repeat([0, 1], size), 2)
    assert sketches.dtype == np.uint16
    assert hyperminhash.estimate_jaccard(sketches[0], sketches)[0] == pytest.approx(
        [1, 9 / 11], abs=0.07
    )
    assert np.equal(
        *hyperminhash.bands(sketches, hyperminhash.choose_band_width(0.8))
    ).any()


def test_jaccard_estimate_corrects_for_random_collisions():
    sketches = hyperminhash.compute_registers(
        mix64(np.arange(4_000_000, dtype=np.uint64)), np.arange(4_000_000) // 4000, 1000
    )
    raw = np.mean([(sketches[i] == sketches[100:]).mean() for i in range(100)])
    corrected = np.mean(
        [
            hyperminhash.estimate_jaccard(sketches[i], sketches[100:])[0]
            for i in range(100)
        ]
    )
    assert raw > 1e-4 and abs(corrected) < raw / 8


def test_connected_components_on_long_shuffled_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((1500, leaf) for leaf in range(1000, 1200)),
        (7000, 7000),
    ]
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 1000) for node in (*range(1001, 1200), 1500)
    ]
    assert_rows(
        connected_components(create_local_df(spark, edges, "a long, b long")), expected
    )
