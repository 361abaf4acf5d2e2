"""Multi-target gradient-boosted regression trees over named feature columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, stddev_pop

from tablewright.models.joint_boosting import fit_multi_target
from tablewright.models.training_rows import feature_array, build_unweighted_examples
from tablewright.runtime import create_local_df, map_concurrently, materialize
from tablewright.sources.sinks import write_table

JOINT_FIT_ROWS = 100_000

_METADATA_SCHEMA = "features array<string>, targets array<string>, fitted array<string>"


@dataclass(frozen=True)
class BoostSettings:
    """Hyperparameters. Boosting stops at `max_trees`, or when the relative drop in validation error is below `min_gain`."""

    max_trees: int = 300
    depth: int = 4
    rate: float = 0.2
    min_gain: float = 0.002
    min_leaf_rows: int = 20
    bins: int = 64
    seed: int = 42


@dataclass(frozen=True)
class BoostedTrees:
    """One fitted ensemble per target. If the training data was empty, there are no models and all predictions are null."""

    features: Sequence[str]
    targets: Sequence[str]
    models: Mapping[str, GBTRegressionModel]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `<target>_estimate` for each target. The features must not be null."""
        scored = df.withColumn(
            "_features", array_to_vector(feature_array(self.features))
        )
        for model in self.models.values():
            scored = model.transform(scored)
        null_estimates = {
            f"{name}_estimate": lit(None).cast("double")
            for name in self.targets
            if name not in self.models
        }
        return scored.withColumns(null_estimates).drop("_features")

    def importances(self) -> dict[str, dict[str, float]]:
        """Return the feature importances per target, as fractions of the total error reduction from splits."""
        by_target = {
            target: model.featureImportances.toArray().tolist()
            for target, model in self.models.items()
        }
        return {
            target: dict(zip(self.features, values))
            for target, values in by_target.items()
        }

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the models and their column metadata to `path`."""
        metadata = (self.features, self.targets, list(self.models))
        write_table(
            create_local_df(spark, [metadata], _METADATA_SCHEMA), f"{path}/columns"
        )
        map_concurrently(
            spark,
            lambda target: self.models[target].save(f"{path}/{target}"),
            self.models,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedTrees":
        """Load the models written by `save`."""
        features, targets, fitted_targets = (
            spark.read.schema(_METADATA_SCHEMA).parquet(f"{path}/columns").first()
        )
        models = map_concurrently(
            spark,
            lambda target: GBTRegressionModel.load(f"{path}/{target}"),
            fitted_targets,
        )
        return cls(features, targets, dict(zip(fitted_targets, models)))


def fit_boosted_trees(
    df: DataFrame,
    features: Sequence[str],
    targets: Sequence[str],
    validates: Column,
    settings: BoostSettings = BoostSettings(),
) -> BoostedTrees:
    """Fit one model per target concurrently, using early stopping followed by a refit.

    The first fit holds out the rows flagged by `validates` and stops when validation error no longer improves. The refit
    trains that many trees on all rows. If all rows or none are flagged, every row is used for both training and
    validation. Above `JOINT_FIT_ROWS` rows, the models are trained jointly to share passes over the data.
    """
    extra_cols = {name: col(name) for name in targets} | {"validates": validates}
    examples = build_unweighted_examples(df, feature_array(features), **extra_cols)
    if examples is None:
        return BoostedTrees(features, targets, {})
    examples = tuning_df = materialize(
        examples.withColumnRenamed("features", "_features")
    )
    has_holdout_expr = F.min("validates") != F.max("validates")
    n_rows, has_holdout, *stddevs = examples.agg(
        count("*"), has_holdout_expr, *map(stddev_pop, targets)
    ).first()
    stddevs = {target: stddev or 1 for target, stddev in zip(targets, stddevs)}
    if not has_holdout:
        tuning_df = examples.withColumn("validates", explode(lit([False, True])))

    def build_estimator(**options: str | int) -> GBTRegressor:
        return GBTRegressor(
            featuresCol="_features",
            maxDepth=settings.depth,
            stepSize=settings.rate,
            minInstancesPerNode=settings.min_leaf_rows,
            maxBins=settings.bins,
            validationTol=settings.min_gain,
            seed=settings.seed,
            **options,
        )

    def fit(target: str) -> GBTRegressionModel:
        # MLlib's tolerance becomes absolute for small errors, so scale the target to unit variance for early stopping.
        tuning_estimator = build_estimator(
            labelCol=target,
            maxIter=settings.max_trees,
            validationIndicatorCol="validates",
        )
        n_trees = tuning_estimator.fit(
            tuning_df.withColumn(target, col(target) / stddevs[target])
        ).getNumTrees
        return build_estimator(labelCol=target, maxIter=n_trees).fit(examples)

    if n_rows > JOINT_FIT_ROWS:
        models = fit_multi_target(
            examples, stddevs, build_estimator(maxIter=settings.max_trees), has_holdout
        )
    else:
        models = map_concurrently(df.sparkSession, fit, targets)
    models = {
        target: model.setPredictionCol(f"{target}_estimate")
        for target, model in zip(targets, models)
    }
    return BoostedTrees(features, targets, models)
