"""Tests for scalers, estimators and metrics on synthetic data with a known signal."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import array, col, expr, lit

from tablewright.functions.logic import alias_columns
from tablewright.models import classification_metrics, regression_metrics, scaling
from tablewright.models.boosted_trees import (
    BoostedTrees,
    BoostSettings,
    fit_boosted_trees,
)
from tablewright.models.classifier import (
    fit_classifier,
    save_classifiers,
    score_with_saved_classifiers,
)
from tablewright.models.clustering import fit_centres, kmeans_elbow
from tablewright.models.encoding import fit_vocabulary, build_label_index, one_hot
from tablewright.models.linear import LinearModel, fit_boosted, fit_ridge
from tablewright.models.projection import Projection, fit_projection
from tablewright.models.training_rows import build_unweighted_examples
from tablewright.runtime import create_local_df, materialize
from tests.support import assert_rows


@pytest.fixture(scope="module")
def planted(spark):
    """Return data where `y` is linear in `a` and `b`, `both` is `a + b`, `noise` is unrelated and `flat` is constant."""
    rng = np.random.default_rng(9)
    a, b, noise, error = rng.normal(size=(4, 600))
    rows = zip(
        range(600), a, b, noise, a + b, [0.1] * 600, 5 + 3 * a - 2 * b + error / 10
    )
    return materialize(
        create_local_df(
            spark,
            rows,
            "id int, a double, b double, noise double, both double, flat double, y double",
        )
    )


def test_one_hot_columns_match_between_training_and_scoring(spark):
    train_df = create_local_df(
        spark, [("b", 2.0), ("a", 1.5), (None, 2.0)], "colour string, state double"
    )
    one_hot_columns = one_hot(fit_vocabulary(train_df, train_df.columns))
    assert list(one_hot_columns) == ["colour_a", "colour_b", "state_1.5", "state_2"]
    assert_rows(
        create_local_df(spark, [("z", 2.0), (None, None)], train_df.schema).select(
            *alias_columns(one_hot_columns)
        ),
        [(0, 0, 0, 1), (0, 0, 0, 0)],
    )
    assert_rows(build_label_index(train_df, "colour"), [("a", 0), ("b", 1)])
    with pytest.raises(ValueError, match="at most 3 category levels"):
        fit_vocabulary(train_df, train_df.columns, max_levels=3)


def test_saved_scalers_transform_and_inverse_transform(spark, tmp_path):
    df = create_local_df(
        spark, [(v, 7) for v in (1, 2, 3, 10)], "v double, flat double"
    )
    fit_functions = {
        "minmax": scaling.fit_minmax,
        "standard": scaling.fit_standard,
        "robust": scaling.fit_robust,
    }
    scaling.save_scalers(
        spark,
        {name: fit(df, df.columns) for name, fit in fit_functions.items()},
        f"{tmp_path}/scalers",
    )
    scalers = scaling.load_scalers(spark, f"{tmp_path}/scalers")
    for name, (centre, divisor) in {
        "minmax": (1, 9),
        "standard": (4, math.sqrt(12.5)),
        "robust": (2.5, 3),
    }.items():
        scaler = scalers[name]["v"]
        round_trip_df = df.select(scaler.apply("v").alias("s")).withColumn(
            "v", scaler.undo("s")
        )
        assert_rows(round_trip_df, [((v - centre) / divisor, v) for v in (1, 2, 3, 10)])
        assert scalers[name]["flat"] == scaling.ScaleParams(7, 1)


def test_boosted_trees_learn_an_interaction_stop_early_on_noise_and_round_trip(
    spark, planted, tmp_path
):
    df = planted.withColumn("corner", expr("double(a > 0 AND b > 0) + abs(a)"))
    settings = BoostSettings(depth=3)
    trees = fit_boosted_trees(
        df.filter("id < 500"),
        ["a", "b", "flat"],
        ["corner", "noise"],
        expr("id < 150"),
        settings,
    )
    trees.save(spark, str(tmp_path))
    scored_df = BoostedTrees.load(spark, str(tmp_path)).predict(df.filter("id >= 500"))
    assert_rows(scored_df, trees.predict(df.filter("id >= 500")), tolerance=0)
    assert (
        regression_metrics.compute_regression_metrics(
            scored_df, "corner", "corner_estimate"
        )
        .first()
        .r2
        > 0.85
    )
    assert (
        trees.models["noise"].getNumTrees
        < trees.models["corner"].getNumTrees
        < settings.max_trees
    )
    assert trees.importances()["corner"]["flat"] == 0


def test_kmeans_elbow_finds_exact_centroids_on_large_input(spark):
    points_df = spark.range(6_000).selectExpr("(id % 2 + id / 1e6) / 100 AS x")
    (row,) = kmeans_elbow(points_df, ["x"], [2]).collect()
    assert np.ravel(row.centres) == pytest.approx([0.00003, 0.01003], abs=1e-7)


def test_ridge_recovers_true_coefficients(spark, planted, tmp_path):
    fit_ridge(planted, ["a", "b", "flat"], ["y", "both"]).save(
        spark, f"{tmp_path}/model"
    )
    model = LinearModel.load(spark, f"{tmp_path}/model")
    assert np.column_stack([model.intercepts, model.slopes]) == pytest.approx(
        np.array([[5, 3, -2, 0], [0, 1, 1, 0]]), abs=0.02
    )


def test_boosting_learns_signal_and_stops_early_on_noise(planted):
    model = fit_boosted(
        planted.filter("id < 300"),
        planted.filter("id >= 300"),
        ["a", "b", "flat"],
        ["y", "noise"],
    )
    assert model.slopes[0] == pytest.approx([3, -2, 0], abs=0.05)
    assert model.steps[1] < model.steps[0] < 2_000
    inverted_target_df = planted.withColumn("y", 10 - col("y"))
    assert fit_boosted(planted, inverted_target_df, ["a", "b"], ["y"]).steps == [0]


def test_saved_projection_produces_uncorrelated_scores(spark, planted, tmp_path):
    fit_projection(planted, ["a", "b", "both", "flat"]).save(
        spark, f"{tmp_path}/projection"
    )
    projection = Projection.load(spark, f"{tmp_path}/projection")
    scores = np.array(planted.select(*projection.scores(4).values()).collect())
    assert np.cov(scores.T, ddof=0) == pytest.approx(
        np.diag(projection.variances), abs=1e-9
    )
    assert sum(projection.variances[:2]) == pytest.approx(3)


def test_kmeans_counts_duplicates_and_caps_clusters_at_distinct_points(spark):
    points_df = create_local_df(spark, [(0.0,)] * 3 + [(4.0,), (100.0,)], "x double")
    assert fit_centres(points_df, ["x"], [1, 2]) == {1: [[20.8]], 2: [[1.0], [100.0]]}
    assert_rows(
        kmeans_elbow(points_df, ["x"], [2, 5]),
        [(2, 5, 12, [[1], [100]]), (5, 5, 0, [[0], [4], [100]])],
    )


def test_regression_metrics_match_hand_computed_values(spark):
    df = create_local_df(
        spark, [(0, 1), (2, 1), (4, 8), (None, 3)], "y double, p double"
    )
    assert_rows(
        regression_metrics.compute_regression_metrics(df, "y", "p"),
        [(3, 6, math.sqrt(6), 2, 0.75, 1, -1.25)],
    )
    assert_rows(regression_metrics.error_percentiles(df, "y", "p"), [(1, 1, 3.4)])
    assert regression_metrics.mae_confidence_half_width(df, "y", "p") == pytest.approx(
        4.302652729749
    )
    assert regression_metrics.mae_confidence_half_width(df.limit(1), "y", "p") is None


@pytest.mark.parametrize(
    ("freedom", "tabulated"),
    [
        (1, 12.706204736),
        (2, 4.302652730),
        (10, 2.228138852),
        (1_000, 1.962339081),
        (10**12, 1.959963985),
    ],
)
def test_student_t_quantiles(freedom, tabulated):
    assert regression_metrics.student_t_quantile(0.975, freedom) == pytest.approx(
        tabulated, abs=1e-8
    )
    assert regression_metrics.student_t_quantile(0.025, freedom) == pytest.approx(
        -tabulated, abs=1e-8
    )


def test_saved_classifier_separates_synthetic_classes(spark, planted, tmp_path):
    labelled_df = planted.withColumn(
        "label", expr("CASE WHEN y < 3 THEN 'low' WHEN y < 7 THEN 'mid' ELSE 'top' END")
    )
    features = array("a", "b")
    model = fit_classifier(
        labelled_df.filter("id < 500"), features, "label", ["low", "mid", "top"]
    )
    save_classifiers(spark, {"later": model}, str(tmp_path))
    scored_df = score_with_saved_classifiers(
        labelled_df.selectExpr("*", "if(id < 500, 'other', 'later') part"),
        features,
        "part",
        str(tmp_path),
    )
    assert scored_df.count() == 100
    assert classification_metrics.accuracy_and_loss(scored_df).first().accuracy > 0.9


def test_classification_metrics_handle_tied_scores_and_unseen_class(spark):
    rows = [
        (1, "a", [0.5, 0.5]),
        (2, "a", [0.2, 0.8]),
        (3, "b", [0.0, 1.0]),
        (4, "new", [0.1, 0.9]),
    ]
    scored_df = create_local_df(
        spark, rows, "id int, label string, scores array<double>"
    ).withColumn("classes", lit(["a", "b"]))
    expected_confusion = [
        ("a", "a", 1, 0.5, None),
        ("a", "b", 1, 0.5, 1),
        ("b", "b", 1, 1, None),
        ("new", "b", 1, 1, 2),
    ]
    expected_report = [
        ("a", 2, 1, 0.5, 2 / 3),
        ("b", 1, 1 / 3, 1, 0.5),
        ("new", 1, 0, 0, 0),
        (None, 4, 4 / 9, 0.5, 7 / 18),
    ]
    losses = -np.log([1e-15, 0.2, 0.5, 1])
    assert_rows(classification_metrics.confusion_matrix(scored_df), expected_confusion)
    assert_rows(
        classification_metrics.classification_report(scored_df),
        [(*row, 0.5) for row in expected_report],
    )
    top_losses_df = classification_metrics.top_losses(scored_df, "id", 2).select(
        "rank", "id", "loss", "mean_loss"
    )
    assert_rows(
        top_losses_df,
        [(1, 4, losses[0], losses.mean()), (2, 2, losses[1], losses.mean())],
    )
