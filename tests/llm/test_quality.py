import zlib

import numpy as np

from tablewright.llm.jobs import quality_report
from tablewright.llm.logistic import fit_logistic, sigmoid
from tablewright.llm.quality import (
    apply_quantile_threshold,
    drop_low_quality,
    preferences_from_labels,
    score_quality,
)
from tablewright.llm.tables import read_corpus
from tablewright.runtime import create_local_df
from tests.llm.support import collect_by_id, make_corpus, random_prose


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int")


def make_low_quality_text(seed: int) -> str:
    """Generate uppercase text with excessive punctuation."""
    return random_prose(seed, 80).upper().replace(" ", "!! ")


def test_predicts_held_out_labels(spark, data_dir, texts):
    true_labels = dict(
        read_corpus(spark, data_dir, "labels").select("doc_id", "quality").collect()
    )
    rows = quality_report(spark, data_dir).collect()
    assert len(rows) == len(texts)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert (
        np.mean(
            [
                row.predicted == true_labels[row.doc_id]
                for row in rows
                if row.held_out and row.doc_id in true_labels
            ]
        )
        >= 0.97
    )


def test_pairwise_loss_recovers_true_weights():
    feature_diffs = np.random.default_rng(0).normal(size=(200, 2))
    true_weights = np.array([2.0, -1.0])
    win_probs = sigmoid(feature_diffs @ true_weights)
    assert np.allclose(
        fit_logistic(feature_diffs, win_probs, 1 - win_probs, 1e-9),
        true_weights,
        atol=1e-4,
    )


def test_preference_pairs_scale_linearly_and_favour_high_quality_docs(spark):
    pairs = preferences_from_labels(
        make_labels_df(spark, [(n, int(n % 3 > 0)) for n in range(3000)])
    ).collect()
    assert 6000 < len(pairs) < 10_000 and all(
        pair.winner % 3 and not pair.loser % 3 for pair in pairs
    )


def test_quantile_threshold_drops_requested_fraction_and_keeps_ties(spark):
    scored_df = create_local_df(
        spark,
        enumerate([1.0, 2.0, 3.0, 3.0, 4.0, None]),
        "doc_id long, strength double",
    )
    retained_ids = {
        fraction: sorted(
            collect_by_id(apply_quantile_threshold(scored_df, fraction).filter("kept"))
        )
        for fraction in (0, 0.2, 0.6, 1)
    }
    assert retained_ids == {
        0: [0, 1, 2, 3, 4],
        0.2: [1, 2, 3, 4],
        0.6: [2, 3, 4],
        1: [],
    }


def test_filter_scores_each_row_on_full_text_despite_null_or_duplicate_ids(spark):
    training_docs = [
        (n, random_prose(n, 20 + 10 * n) if n % 2 else make_low_quality_text(n))
        for n in range(40)
    ]
    high_quality = [
        (None, random_prose(50, 90)),
        (51, random_prose(51, 90)),
        (51, random_prose(51, 90)),
        (52, random_prose(52, 90)),
        (53, random_prose(53, 60_000)),
    ]
    low_quality = [
        (None, make_low_quality_text(54)),
        (52, make_low_quality_text(55)),
        (56, None),
        (57, " "),
        (58, random_prose(58, 200) + make_low_quality_text(58) * 300),
    ]
    docs_df = make_corpus(spark, training_docs + high_quality + low_quality)
    labels_df = make_labels_df(
        spark,
        [
            *((n, n % 2) for n in range(40)),
            (1, 1),
            (None, 0),
            (2, None),
            (999, 0),
            (56, 0),
        ],
    )
    filtered_df = drop_low_quality(docs_df, labels_df)
    assert filtered_df.columns == docs_df.columns
    assert sorted((row[:2] for row in filtered_df.collect()), key=str) == sorted(
        training_docs[1::2] + high_quality, key=str
    )


def test_threshold_is_robust_to_mislabelled_high_quality_docs(spark):
    texts = [
        make_low_quality_text(n) if n < 60 else random_prose(n, 150) for n in range(300)
    ]
    labels_df = make_labels_df(
        spark, [(n, int(n >= 60 and n % 15 > 0)) for n in range(300)]
    )
    retained_ids = set(
        collect_by_id(drop_low_quality(make_corpus(spark, texts), labels_df))
    )
    assert min(retained_ids) >= 60 and retained_ids >= {
        n for n in range(60, 300) if n % 15
    }


def test_single_class_labels_accept_nonempty_text_and_empty_input_returns_no_rows(
    spark,
):
    scored_df = score_quality(
        make_corpus(spark, ["one text", make_low_quality_text(1), ""]),
        make_labels_df(spark, [(1, 0)]),
    )
    assert {row.doc_id: row.score for row in scored_df.collect()} == {
        0: 1.0,
        1: 1.0,
        2: 0.0,
    }
    assert score_quality(make_corpus(spark, []), make_labels_df(spark, [])).count() == 0
