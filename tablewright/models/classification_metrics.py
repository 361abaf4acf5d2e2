"""Evaluation metrics for classifiers.

Scored rows contain the true `label`, the model's ordered `classes`, and one probability per class in `scores`.
Group with the `by` columns to evaluate several classifiers separately.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    col,
    count,
    desc,
    element_at,
    get,
    greatest,
    lit,
    log,
    try_divide,
    when,
    zeroifnull,
)

from tablewright.operators.joins import join_group_columns, with_group_aggregates
from tablewright.operators.ranking import rank_rows, top_k
from tablewright.operators.reshape import unpivot_by_entity, union_all
from tablewright.runtime import materialize

MIN_PROBABILITY = 1e-15


def predicted_class() -> Column:
    """Return the class with the highest score. Ties go to the first class."""
    return element_at(
        "classes", array_position("scores", array_max("scores")).cast("int")
    )


def cross_entropy() -> Column:
    """Return the negative log probability of the true label. Labels unknown to the model get `MIN_PROBABILITY`."""
    label_score = get("scores", array_position("classes", col("label")).cast("int") - 1)
    return 0.0 - log(greatest(label_score, lit(MIN_PROBABILITY)))


def _count_outcomes(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    grouped = scored.groupBy(
        *by, col("label").alias("actual"), predicted_class().alias("predicted")
    )
    return materialize(grouped.agg(count("*").alias("n")))


def accuracy_and_loss(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `n_rows`, `accuracy` (the fraction of correct predictions) and `loss` (the mean cross-entropy)."""
    is_correct = (predicted_class() == col("label")).cast("int")
    return scored.groupBy(*by).agg(
        count("*").alias("n_rows"),
        avg(is_correct).alias("accuracy"),
        avg(cross_entropy()).alias("loss"),
    )


def confusion_matrix(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the count `n` of each observed (`actual`, `predicted`) pair and its `share` of the actual class.

    `confusion_rank` ranks the misclassified pairs by descending count.
    """
    counts = with_group_aggregates(
        _count_outcomes(scored, by), [*by, "actual"], support=F.sum("n")
    )
    counts = counts.withColumn("share", col("n") / col("support")).drop("support")
    is_correct = col("actual") == col("predicted")
    ranked = rank_rows(
        counts, [is_correct, desc("n"), "actual", "predicted"], by, "confusion_rank"
    )
    return ranked.withColumn(
        "confusion_rank", when(~is_correct, col("confusion_rank").cast("int"))
    )


def classification_report(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `support`, `precision`, `recall` and `f1` per `label` (0 where undefined), plus the overall `accuracy`.

    An extra row with a null label holds the total support and the macro averages.
    """
    n, zero = col("n"), lit(0).cast("bigint")
    true_positives = when(col("actual") == col("predicted"), n).otherwise(zero)
    cols_by_side = {
        "actual": {
            "label": "actual",
            "support": n,
            "claimed": zero,
            "hits": true_positives,
        },
        "predicted": {
            "label": "predicted",
            "support": zero,
            "claimed": n,
            "hits": zero,
        },
    }
    support, n_predicted, true_positives = map(F.sum, ("support", "claimed", "hits"))
    ratios = {
        "precision": (true_positives, n_predicted),
        "recall": (true_positives, support),
        "f1": (2 * true_positives, support + n_predicted),
    }
    class_metrics = (
        unpivot_by_entity(_count_outcomes(scored, by), "side", cols_by_side, by)
        .groupBy(*by, "label")
        .agg(
            support.alias("support"),
            *[
                zeroifnull(try_divide(*operands)).alias(name)
                for name, operands in ratios.items()
            ],
            true_positives.alias("hits"),
        )
    )
    macro_avg = class_metrics.groupBy(*by).agg(
        support.alias("support"), *[avg(name).alias(name) for name in ratios]
    )
    accuracy = class_metrics.groupBy(*by).agg(
        (true_positives / support).alias("accuracy")
    )
    return join_group_columns(
        union_all(class_metrics.drop("hits"), macro_avg), accuracy, by
    )


def top_losses(
    scored: DataFrame, key: str, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` rows by `loss` (to six decimals, ties broken by `key`), along with the `mean_loss`."""
    output_cols = [key, "label", "predicted", "loss"]
    losses = scored.withColumns(
        {"predicted": predicted_class(), "loss": cross_entropy()}
    )
    losses = materialize(losses.select(*by, *output_cols))
    highest_losses = top_k(losses, [F.round("loss", 6).desc(), key], k, by).select(
        *by, "rank", *output_cols
    )
    return join_group_columns(
        highest_losses, losses.groupBy(*by).agg(avg("loss").alias("mean_loss")), by
    )
