"""Per-segment fare models, with segments defined by origin and fare basis or by clustering."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count_if, expr, get, lit, zeroifnull

from tablewright.functions.logic import all_of, alias_columns
from tablewright.models.clustering import (
    fit_centres,
    kmeans_elbow,
    load_centres,
    nearest_centre,
    save_centres,
)
from tablewright.models.forests import Forest, ForestSettings, fit_forest
from tablewright.models.projection import Projection, fit_projection
from tablewright.models.regression_metrics import compute_regression_metrics
from tablewright.operators.reshape import union_all
from tablewright.operators.splits import (
    TEST_FILTER,
    TRAIN_FILTER,
    split_by_group,
    split_random,
    split_by_condition,
)
from tablewright.plans.airline.fares import TICKET, load_analysis_table
from tablewright.plans.airline.features import (
    ALL_FEATURES,
    CORE_FEATURES,
    TARGET,
    TRAIN_YEAR,
    load_candidates,
)
from tablewright.runtime import (
    collect_bounded,
    run_concurrently,
    create_local_df,
    map_concurrently,
    materialize,
    materialize_table,
    resolve_output_dir,
)
from tablewright.sources.sinks import write_csv, write_table
from tablewright.sources.versions import publishing

SEGMENT_KEYS = ["startseg", "fare_basis"]
FEATURE_SETS = {"vif": CORE_FEATURES, "basic": ALL_FEATURES}
MAX_SEGMENTS = 10_000
PCA_COLUMNS = ["pc1", "pc2"]
NUM_CLUSTERS = 2


def _load_train_test_years(
    spark: SparkSession, data_dir: str, train_year: int, cols: Sequence[str]
) -> DataFrame:
    """Load `train_year` as the `train` split and the following year as the `test` split."""
    df = load_candidates(spark, data_dir).filter(
        col("year").isin(train_year, train_year + 1)
    )
    return materialize_table(
        split_by_condition(df, col("year") == train_year).select(*cols, TARGET, "split")
    )


def _load_components(
    spark: SparkSession, data_dir: str
) -> tuple[Projection, DataFrame]:
    """Fit PCA on all tickets' core features; return the projection and each ticket's first two component scores."""
    features = materialize(
        load_analysis_table(spark, data_dir).select(*TICKET, *CORE_FEATURES)
    )
    projection = fit_projection(features, CORE_FEATURES)
    return projection, features.select(
        *TICKET, *alias_columns(projection.scores(len(PCA_COLUMNS)))
    )


def fare_segment_experiments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_year: int = TRAIN_YEAR,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Evaluate a random forest per origin, fare basis and feature set, trained on one year and tested on the next."""
    df = _load_train_test_years(
        spark, data_dir, train_year, [*SEGMENT_KEYS, *ALL_FEATURES]
    )
    split_counts = df.groupBy(*SEGMENT_KEYS).agg(
        count_if(expr(TRAIN_FILTER)).alias("n_train"),
        count_if(expr(TEST_FILTER)).alias("n_test"),
    )
    segments = collect_bounded(
        split_counts.filter("n_train >= 2 AND n_test >= 2"),
        MAX_SEGMENTS,
        "fare segments",
    )

    def run_experiment(trial: tuple[Row, str]) -> tuple:
        segment, feature_set = trial
        segment_df = df.filter(
            all_of(col(name) == segment[name] for name in SEGMENT_KEYS)
        )
        model = fit_forest(
            segment_df.filter(TRAIN_FILTER), FEATURE_SETS[feature_set], TARGET, forest
        )
        metrics = compute_regression_metrics(
            model.predict(segment_df, "predicted"), TARGET, "predicted", ["split"]
        )
        scores = {
            split: values
            for split, *values in metrics.select("split", "r2", "rmse").collect()
        }
        return (
            *segment[: len(SEGMENT_KEYS)],
            feature_set,
            segment.n_train,
            segment.n_test,
            *scores["train"],
            *scores["test"],
        )

    results = create_local_df(
        spark,
        map_concurrently(spark, run_experiment, product(segments, FEATURE_SETS)),
        "startseg string, fare_basis string, feature_set string, n_train bigint, n_test bigint, "
        "train_r2 double, train_rmse double, test_r2 double, test_rmse double",
    )
    write_csv(results, f"{resolve_output_dir(spark, out_dir)}/fare_experiments")
    return results


def fare_flight_holdout(
    spark: SparkSession,
    data_dir: str,
    held_out_share: float = 0.2,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Evaluate a random forest fare model on unseen flights, returning regression metrics per origin and `split`.

    Entire flight numbers are held out, so no ticket from a test flight leaks into the training set.
    """
    tickets = load_candidates(spark, data_dir)
    df = materialize_table(
        tickets.select("flight_number", "startseg", TARGET, *ALL_FEATURES)
    )
    held_out = split_random(
        df.select("flight_number").distinct(), 1 - held_out_share, forest.seed
    ).filter(TEST_FILTER)
    df = split_by_group(df, ["flight_number"], held_out)
    model = fit_forest(df.filter(TRAIN_FILTER), ALL_FEATURES, TARGET, forest)
    metrics = compute_regression_metrics(
        model.predict(df, "predicted"), TARGET, "predicted", ["startseg", "split"]
    )
    return metrics.select("startseg", "split", "n_rows", "rmse", "mae", "r2")


def fare_principal_components(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return PCA loadings for the standardised core features; save the projection and each ticket's first two scores."""
    output_root = resolve_output_dir(spark, out_dir)
    projection, scores = _load_components(spark, data_dir)
    run_concurrently(
        spark,
        lambda: projection.save(spark, f"{output_root}/fare_projection"),
        lambda: write_table(scores, f"{output_root}/fare_component_scores"),
    )
    return projection.loadings(spark)


def fare_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = NUM_CLUSTERS,
) -> DataFrame:
    """Assign each ticket a k-means cluster and centre on the first two principal components, and save the centres."""
    _, points = _load_components(spark, data_dir)
    centres = fit_centres(points, PCA_COLUMNS, [k]).get(k, [])
    save_centres(spark, centres, f"{resolve_output_dir(spark, out_dir)}/fare_centres")
    centre = get(lit(centres).cast("array<array<double>>"), "cluster")
    return points.withColumn(
        "cluster", nearest_centre(PCA_COLUMNS, centres)
    ).withColumns({"centre1": centre[0], "centre2": centre[1]})


def fare_cluster_elbow(
    spark: SparkSession, data_dir: str, max_clusters: int = 19
) -> DataFrame:
    """Compute k-means inertia on the first two components for each cluster count, for use in the elbow method."""
    return kmeans_elbow(
        _load_components(spark, data_dir)[1], PCA_COLUMNS, range(1, max_clusters + 1)
    )


def publish_cluster_models(
    train_df: DataFrame,
    model_dir: str,
    forest: ForestSettings = ForestSettings(),
    k: int = NUM_CLUSTERS,
) -> str:
    """Fit and publish the PCA projection, k-means centres and per-cluster forests; return their version directory."""
    spark = train_df.sparkSession
    projection = fit_projection(train_df, CORE_FEATURES)
    # Materialize the scores; otherwise each cluster filter recomputes the projection in every distance term.
    points = materialize_table(
        train_df.select(TARGET, *alias_columns(projection.scores(len(PCA_COLUMNS))))
    )
    centres = fit_centres(points, PCA_COLUMNS, [k]).get(k, [])
    with publishing(spark, model_dir) as version_dir:

        def publish_forest(cluster: int) -> None:
            cluster_df = points.filter(nearest_centre(PCA_COLUMNS, centres) == cluster)
            # There are only two features, so consider both at every tree split.
            model = fit_forest(
                cluster_df, PCA_COLUMNS, TARGET, replace(forest, feature_share=1.0)
            )
            model.save(spark, f"{version_dir}/cluster_{cluster}")

        run_concurrently(
            spark,
            lambda: map_concurrently(
                spark, publish_forest, range(max(len(centres), 1))
            ),
            lambda: projection.save(spark, f"{version_dir}/projection"),
            lambda: save_centres(spark, centres, f"{version_dir}/centres"),
        )
    return version_dir


def predict_by_cluster(df: DataFrame, version_dir: str) -> DataFrame:
    """Add `pc1`, `pc2`, `cluster` and `predicted_fare` using the models saved by `publish_cluster_models`."""
    spark = df.sparkSession
    centres = load_centres(spark, f"{version_dir}/centres")
    points = materialize_table(
        df.withColumns(
            Projection.load(spark, f"{version_dir}/projection").scores(len(PCA_COLUMNS))
        )
    )
    points = points.withColumn(
        "cluster", zeroifnull(nearest_centre(PCA_COLUMNS, centres))
    )

    def predict(cluster: int) -> DataFrame:
        forest = Forest.load(spark, f"{version_dir}/cluster_{cluster}")
        return forest.predict(
            points.filter(col("cluster") == cluster), "predicted_fare"
        )

    return union_all(*map_concurrently(spark, predict, range(max(len(centres), 1))))


def fare_cluster_regression(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_year: int = TRAIN_YEAR,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Predict list fares with a random forest per cluster on two principal components, all fitted on `train_year`.

    Scores that year and the next with the saved models, and writes regression metrics per cluster and split.
    """
    output_root = resolve_output_dir(spark, out_dir)
    df = _load_train_test_years(spark, data_dir, train_year, [*TICKET, *CORE_FEATURES])
    scored = predict_by_cluster(
        df,
        publish_cluster_models(
            df.filter(TRAIN_FILTER), f"{output_root}/fare_cluster_models", forest
        ),
    )
    scored = materialize(scored.drop(*CORE_FEATURES))
    metrics = compute_regression_metrics(
        scored, TARGET, "predicted_fare", ["cluster", "split"]
    )
    write_table(metrics, f"{output_root}/fare_cluster_errors")
    return scored
