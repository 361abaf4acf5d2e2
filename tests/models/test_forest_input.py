"""Tests for the cost of re-reading training data for a large random forest."""

from pyspark.sql.functions import array, col

from tablewright.models import training_rows
from tests.support import get_final_plan


def test_large_forest_input_is_not_sorted_again_on_read(spark, monkeypatch):
    monkeypatch.setattr(training_rows, "LARGE_FOREST_ROWS", 100)
    input_df = spark.range(500).selectExpr("id % 50 AS y", "id % 10 AS x")
    examples_df = training_rows.build_unweighted_examples(
        input_df, array("x"), deep_trees=True, label=col("y")
    )
    assert "Sort" not in get_final_plan(examples_df) and examples_df.count() == 500
