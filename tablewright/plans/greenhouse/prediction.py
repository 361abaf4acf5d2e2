"""Greenhouse climate prediction: model training, feature importance and batch scoring with the saved model."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, expr, lit

from tablewright.functions.logic import alias_columns
from tablewright.models.boosted_trees import (
    BoostedTrees,
    BoostSettings,
    fit_boosted_trees,
)
from tablewright.models.linear import LinearModel, fit_boosted
from tablewright.models.regression_metrics import error_aggregates
from tablewright.operators.joins import join_group_columns
from tablewright.operators.reshape import unpivot_by_entity
from tablewright.operators.series import split_long_series
from tablewright.operators.splits import TEST_FILTER, TRAIN_FILTER, split_by_position
from tablewright.plans.greenhouse.climate import (
    CLIMATE_FIELDS,
    HORIZON,
    TARGET_COLUMNS,
    TRAIN_SHARE,
    Preparation,
    build_examples,
    fit_preprocessor,
    load_split_series,
)
from tablewright.plans.greenhouse.messages import (
    MINUTE_COLUMN,
    READING_KEY_COLUMNS,
    load_series,
)
from tablewright.runtime import (
    run_concurrently,
    create_local_df,
    materialize,
    on_wide_rows,
    resolve_output_dir,
)
from tablewright.sources.sinks import write_table
from tablewright.sources.versions import latest_version, publishing, version_path


class Experiment(NamedTuple):
    """A fitted preprocessor, the preprocessed training set, and the test examples.

    The last 20% of each controller's training rows are labeled `test` and form the validation set for early stopping.
    """

    preparation: Preparation
    training: DataFrame
    test: DataFrame


@dataclass(frozen=True)
class ClimateModel:
    """A boosted linear model that extrapolates beyond the training range, plus boosted trees fitted to its residuals."""

    preparation: Preparation
    linear: LinearModel
    trees: BoostedTrees
    horizon: int

    def predict(self, examples: DataFrame, need_targets: bool = True) -> DataFrame:
        """Return `current_value` and unscaled and scaled `actual` and `predicted` per complete example and `target`."""
        predictions = self.trees.predict(self.preparation.apply(examples, need_targets))
        predictions = predictions.withColumns(
            {
                f"{name}_estimate": self.linear.prediction(name)
                + col(f"{name}_estimate")
                for name in TARGET_COLUMNS
            }
        )
        output_columns = {
            field: {
                "current_value": f"unscaled.{field}",
                "actual": f"unscaled.{target}",
                "predicted": self.preparation.targets[target].undo(
                    f"{target}_estimate"
                ),
                "scaled_actual": target,
                "scaled_predicted": f"{target}_estimate",
            }
            for field, target in zip(CLIMATE_FIELDS, TARGET_COLUMNS)
        }
        return unpivot_by_entity(
            predictions, "target", output_columns, READING_KEY_COLUMNS
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save all artifacts required for scoring."""
        run_concurrently(
            spark,
            lambda: self.preparation.save(spark, f"{path}/preparation"),
            lambda: self.linear.save(spark, f"{path}/coefficients"),
            lambda: self.trees.save(spark, f"{path}/trees"),
            lambda: write_table(
                create_local_df(spark, [(self.horizon,)], "horizon int"),
                f"{path}/horizon",
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClimateModel":
        """Load a model written by `save`."""
        artifacts = run_concurrently(
            spark,
            lambda: Preparation.load(spark, f"{path}/preparation"),
            lambda: LinearModel.load(spark, f"{path}/coefficients"),
            lambda: BoostedTrees.load(spark, f"{path}/trees"),
            lambda: spark.read.parquet(f"{path}/horizon").first().horizon,
        )
        return cls(*artifacts)


def load_experiment(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON
) -> Experiment:
    """Split the readings chronologically. Training gaps are interpolated from training data only, to prevent leakage."""
    readings, series = load_split_series(spark, data_dir)
    readings = materialize(readings)
    train_df, test_df = run_concurrently(
        spark,
        lambda: materialize(
            build_examples(readings.filter(TRAIN_FILTER), series, horizon)
        ),
        lambda: materialize(
            build_examples(readings, series, horizon).filter(TEST_FILTER)
        ),
    )
    preprocessor = fit_preprocessor(train_df)
    preprocessed, series = split_long_series(
        preprocessor.apply(train_df).drop("unscaled"),
        series.keys,
        [MINUTE_COLUMN],
        train_df,
    )
    return Experiment(
        preprocessor,
        materialize(split_by_position(preprocessed, series, TRAIN_SHARE)),
        test_df,
    )


def fit_climate_model(
    experiment: Experiment, horizon: int, boosting: BoostSettings = BoostSettings()
) -> ClimateModel:
    """Fit the boosted linear model, then fit boosted trees to its residuals. Both use early stopping."""
    train_df = experiment.training
    feature_columns = list(experiment.preparation.features)
    linear = fit_boosted(
        train_df.filter(TRAIN_FILTER),
        train_df.filter(TEST_FILTER),
        feature_columns,
        TARGET_COLUMNS,
    )
    residuals = train_df.withColumns(
        {target: col(target) - linear.prediction(target) for target in TARGET_COLUMNS}
    )
    trees = fit_boosted_trees(
        residuals, feature_columns, TARGET_COLUMNS, expr(TEST_FILTER), boosting
    )
    return ClimateModel(experiment.preparation, linear, trees, horizon)


@on_wide_rows
def telemetry_multi_target_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizon: int = HORIZON,
    boosting: BoostSettings = BoostSettings(),
) -> DataFrame:
    """Train a model for all ten climate targets `horizon` readings ahead, and score the test set in original units.

    The model is published with its preprocessor and test metrics, per target and overall (the row with a null target).
    """
    experiment = load_experiment(spark, data_dir, horizon)
    model = fit_climate_model(experiment, horizon, boosting)
    unscaled_metrics = error_aggregates("actual", "predicted")
    scaled_metrics = error_aggregates("scaled_actual", "scaled_predicted")
    metrics = {
        "mse": unscaled_metrics["mse"],
        "rmse": unscaled_metrics["rmse"],
        "scaled_mse": scaled_metrics["mse"],
        "scaled_rmse": scaled_metrics["rmse"],
    }
    with publishing(
        spark, f"{resolve_output_dir(spark, out_dir)}/climate_model"
    ) as version_dir:
        predictions, _ = run_concurrently(
            spark,
            lambda: materialize(model.predict(experiment.test)),
            lambda: model.save(spark, version_dir),
        )
        write_table(
            predictions.rollup("target").agg(*alias_columns(metrics)),
            f"{version_dir}/errors",
        )
    return predictions.select(*READING_KEY_COLUMNS, "target", "actual", "predicted")


@on_wide_rows
def score_readings(
    spark: SparkSession, data_dir: str, model_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score every complete reading with the latest published climate model; fails if there is none.

    No fitting is performed. `actual` holds the value at the forecast horizon, where already available.
    """
    version = latest_version(spark, model_dir)
    model = ClimateModel.load(spark, version_path(model_dir, version))
    examples = materialize(build_examples(*load_series(spark, data_dir), model.horizon))
    predictions = model.predict(examples, need_targets=False).select(
        *READING_KEY_COLUMNS,
        "target",
        "current_value",
        "actual",
        "predicted",
        lit(version).alias("model_version"),
    )
    return write_table(
        predictions, f"{resolve_output_dir(spark, out_dir)}/climate_predictions"
    )


def telemetry_batch_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizon: int = HORIZON,
    boosting: BoostSettings = BoostSettings(),
) -> DataFrame:
    """Train and publish a new climate model, then reload it to score every complete reading."""
    output_dir = resolve_output_dir(spark, out_dir)
    telemetry_multi_target_model(spark, data_dir, output_dir, horizon, boosting)
    return score_readings(spark, data_dir, f"{output_dir}/climate_model", output_dir)


@on_wide_rows
def telemetry_feature_importance(
    spark: SparkSession,
    data_dir: str,
    horizon: int = HORIZON,
    boosting: BoostSettings = BoostSettings(),
) -> DataFrame:
    """Fit standalone boosted trees to each climate target, and rank features by their share of the error reduction.

    Reports the test RMSE of the trees and of a training-mean baseline to indicate how reliable the ranking is.
    """
    preprocessor, train_df, test_df = load_experiment(spark, data_dir, horizon)
    trees = fit_boosted_trees(
        train_df,
        list(preprocessor.features),
        TARGET_COLUMNS,
        expr(TEST_FILTER),
        boosting,
    )
    target_means = train_df.agg(
        *[avg(target).alias(f"{target}_mean") for target in TARGET_COLUMNS]
    )
    predictions = join_group_columns(
        trees.predict(preprocessor.apply(test_df)), target_means, []
    )
    rmse_exprs = [
        array(
            *[
                error_aggregates(target, f"{target}_{suffix}")["rmse"]
                for suffix in ("estimate", "mean")
            ]
        )
        for target in TARGET_COLUMNS
    ]
    scaled_rmses = dict(zip(TARGET_COLUMNS, predictions.agg(*rmse_exprs).first()))
    rows = []
    for target, importances in trees.importances().items():
        rmses = [
            rmse and rmse * preprocessor.targets[target].divisor
            for rmse in scaled_rmses[target]
        ]
        ranked_features = enumerate(
            sorted(importances, key=lambda feature: (-importances[feature], feature)),
            start=1,
        )
        rows += [
            (
                target.removesuffix("_target"),
                feature,
                importances[feature],
                rank,
                *rmses,
            )
            for rank, feature in ranked_features
        ]
    schema = "target string, feature string, importance double, rank int, test_rmse double, baseline_rmse double"
    return create_local_df(spark, rows, schema)
