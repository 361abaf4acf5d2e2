"""Tests for the partitioning and sort order of training data for a large random forest."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, spark_partition_id

from tablewright.models.training_rows import (
    feature_array,
    build_unweighted_examples,
    estimate_num_partitions,
)


def test_large_forest_input_keeps_all_rows_in_few_sorted_partitions(spark):
    input_df = spark.range(120_000).selectExpr(
        "id", "id % 1000 AS fine", "id % 2 AS flag"
    )

    def collect_layout(df):
        examples_df = build_unweighted_examples(
            df, feature_array(["fine", "flag"]), deep_trees=True, label=col("id")
        )
        layout_df = examples_df.select(
            spark_partition_id(), vector_to_array("features")[1], "label"
        )
        return layout_df.toDF("task", "flag", "label").toArrow().to_pandas()

    layout_pdf = collect_layout(input_df)
    assert sorted(layout_pdf.label) == list(range(120_000))
    assert layout_pdf.task.nunique() < estimate_num_partitions(120_000) / 2
    assert layout_pdf.groupby("task").flag.is_monotonic_increasing.all()
    assert layout_pdf.equals(collect_layout(input_df.repartition(3)))
