"""Multinomial logistic regression on feature arrays. Models are stored as table rows and joined in for scoring."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    col,
    exp,
    lit,
    transform,
    zip_with,
)

from tablewright.functions.logic import bind_once
from tablewright.models.training_rows import build_weighted_examples
from tablewright.operators.joins import join_group_columns
from tablewright.runtime import create_local_df
from tablewright.sources.sinks import write_table

PENALTY = 0.01
# Training normally stops at convergence. This limit only guards against fits that do not converge.
MAX_ITERATIONS = 500

_SCHEMA = "name string, classes array<string>, intercepts array<double>, weights array<array<double>>"


class Classifier(NamedTuple):
    """A fitted model, with an intercept and a weight vector for each class."""

    classes: Sequence[str]
    intercepts: Sequence[float]
    weights: Sequence[Sequence[float]]


def fit_classifier(
    df: DataFrame,
    features: Column,
    label: str,
    classes: Sequence[str],
    penalty: float = PENALTY,
    max_iterations: int = MAX_ITERATIONS,
) -> Classifier:
    """Fit a multinomial logistic regression. Every row's `label` must be one of `classes`."""
    estimator = LogisticRegression(
        family="multinomial",
        weightCol="weight",
        regParam=penalty,
        maxIter=max_iterations,
    )
    examples = build_weighted_examples(
        df, features, array_position(lit(list(classes)), col(label)) - 1
    )
    if examples is None:
        raise ValueError("A classifier needs at least one training row.")
    model = estimator.fit(examples)
    return Classifier(
        list(classes),
        model.interceptVector.toArray().tolist(),
        model.coefficientMatrix.toArray().tolist(),
    )


def save_classifiers(
    spark: SparkSession, classifiers: Mapping[str, Classifier], path: str
) -> None:
    """Save named classifiers, one per row. The order of `classes` defines each classifier's label indices."""
    write_table(
        create_local_df(
            spark, [(name, *model) for name, model in classifiers.items()], _SCHEMA
        ),
        path,
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _softmax(logits: Column) -> Column:
    exp_logits = bind_once(
        array_max(logits),
        lambda max_logit: transform(logits, lambda logit: exp(logit - max_logit)),
    )
    return bind_once(
        exp_logits,
        lambda exps: bind_once(
            _array_sum(exps), lambda total: transform(exps, lambda x: x / total)
        ),
    )


def score_with_saved_classifiers(
    df: DataFrame, features: Column, model_col: str, path: str
) -> DataFrame:
    """Score each row with the saved classifier named in `model_col`, dropping rows with no matching classifier.

    Adds `classes` and `scores`, which holds one probability per class.
    """
    models = (
        df.sparkSession.read.schema(_SCHEMA)
        .parquet(path)
        .toDF(model_col, "classes", "_intercepts", "_weights")
    )

    def compute_logits(inputs: Column) -> Column:
        dot_products = transform(
            "_weights",
            lambda weights: _array_sum(zip_with(weights, inputs, lambda a, b: a * b)),
        )
        return zip_with("_intercepts", dot_products, lambda a, b: a + b)

    scores = bind_once(bind_once(features, compute_logits), _softmax)
    return join_group_columns(df, models, [model_col]).select(
        *df.columns, "classes", scores.alias("scores")
    )
