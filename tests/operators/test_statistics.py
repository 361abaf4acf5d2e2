"""Tests for quantile, profiling and correlation operators against NumPy and pandas."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablewright.operators import profiling
from tablewright.operators.correlation import (
    collect_moments,
    flag_correlated_pairs,
    correlation_matrix,
)
from tablewright.operators.flag_correlation import attribute_correlations
from tablewright.operators.quantiles import exact_quantiles
from tablewright.runtime import create_local_df
from tests.support import assert_rows, collect_column, configured


def _make_values_df(spark, values):
    return create_local_df(spark, zip(values), "v double")


def test_exact_quantiles(spark, any_layout):
    rng = np.random.default_rng(2)
    groups = {
        "spread": rng.normal(1e9, 1, 301),
        "tied": rng.integers(0, 3, 40) * 1.0,
        "one": [5.0],
        None: [1.0, 2.0],
    }
    rows = [(key, float(v)) for key, values in groups.items() for v in values] + [
        ("spread", None),
        ("void", None),
    ]
    probabilities = {"low": 0.0, "q1": 0.25, "p90": 0.9, "high": 1.0}
    result_df = exact_quantiles(
        create_local_df(spark, rows, "key string, v double"),
        "v",
        probabilities,
        ["key"],
    )
    for key, *quantiles in result_df.collect():
        assert quantiles == pytest.approx(
            np.quantile(groups.pop(key), list(probabilities.values())), abs=1e-6, rel=0
        )
    assert not groups


def test_value_on_iqr_fence_is_outlier_only_when_inclusive(spark):
    flagged_df = profiling.flag_outliers(
        _make_values_df(spark, [1, 2, 3, 4, 7, None]), "v", deviations=1.5
    )
    assert collect_column(flagged_df.where("iqr_outlier"), "v") == []
    assert collect_column(flagged_df.where("z_outlier"), "v") == [7]
    fences_df = flagged_df.withColumns(profiling.iqr_fences())
    assert collect_column(
        fences_df.where(profiling.is_outside_fences("v", inclusive=True)), "v"
    ) == [7]


def test_histograms(spark):
    df = _make_values_df(spark, [0, 1, 1, 6, None])
    assert_rows(
        profiling.histogram(df, "v", 3), [(0, 0, 2, 3), (1, 2, 4, 0), (2, 4, 6, 1)]
    )
    assert_rows(
        profiling.histogram(df, "v", [1, 2, 6]),
        [(-1, None, 1, 1), (0, 1, 2, 2), (1, 2, 6, 1)],
    )
    assert_rows(profiling.histogram(df, "v", [0, 5]), [(0, 0, 5, 3), (1, 5, None, 1)])
    assert_rows(
        profiling.histogram(_make_values_df(spark, [4, 4]), "v", 3), [(0, 4, 4, 2)]
    )


def test_null_patterns_group_columns_by_null_positions_not_counts(spark):
    columns = [f"c{n:02}" for n in range(70)]
    null_cols_by_row = [{"c01", "c69", "c02"}, {"c01", "c69"}, {"c02"}, set()]
    df = create_local_df(
        spark,
        [
            [None if c in null_cols else 1 for c in columns]
            for null_cols in null_cols_by_row
        ],
        ", ".join(f"{c} int" for c in columns),
    )
    assert_rows(
        profiling.null_patterns(df, columns),
        [("c01", 2, "c01", 2, 1), ("c69", 2, "c01", 2, 1), ("c02", 2, "c02", 1, 1)],
    )


def test_column_profiles(spark):
    df = create_local_df(
        spark,
        [("Red", 1.0, None), ("RED", 1.0, None), (None, None, None)],
        "colour string, one double, void double",
    )
    assert profiling.find_uninformative_columns(df, df.columns) == {
        "one": "constant",
        "void": "empty",
    }
    assert_rows(
        profiling.distinct_profile(df, df.columns),
        [("colour", 2, 2, 1), ("one", 2, 1, 1), ("void", 0, 0, 0)],
    )


def test_correlations_are_pairwise_complete_and_merge_across_batches(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=200)
    pdf = pd.DataFrame(
        {
            "a": 1e7 + base,
            "b": base + rng.normal(size=200) / 9,
            "c": rng.normal(size=200),
            "flat": 0.1,
            "void": np.nan,
        }
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2)
    pdf["flat_beside_b"] = np.where(pdf.b.notna(), 0.3, base)
    df = create_local_df(
        spark,
        pdf.astype(object).where(pdf.notna(), None).values,
        ", ".join(f"{c} double" for c in pdf),
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        matrix_rows = flag_correlated_pairs(
            correlation_matrix(df.repartition(3), list(pdf)), 0.9
        ).collect()
    assert len(matrix_rows) == 15
    for row in matrix_rows:
        complete_pdf = pdf[[row.field_a, row.field_b]].dropna()
        assert row.n_rows == len(complete_pdf)
        assert row.r == (
            pytest.approx(np.corrcoef(complete_pdf.T)[0, 1], abs=1e-9)
            if complete_pdf.nunique().min() > 1
            else None
        )
        assert (row.partners_a, row.partners_b) == (
            row.field_a in ("a", "b"),
            row.field_b in ("a", "b"),
        )
    assert [(row.field_a, row.field_b) for row in matrix_rows if row.strong] == [
        ("a", "b")
    ]


def test_moments_use_frequency_weights(spark):
    rows = np.array([(1.0, 2.0, 3), (4.0, 1.0, 1), (2.0, 7.0, 2)])
    moments = collect_moments(
        create_local_df(spark, rows, "a double, b double, w double"), ["a", "b"], "w"
    )
    assert moments.n == 6
    assert moments.covariance == pytest.approx(
        np.cov(rows[:, :2].T, fweights=[3, 1, 2], ddof=0)
    )


def test_attribute_correlations_support_over_1000_categories(spark):
    df = spark.range(2_200).selectExpr(
        "id % 1100 AS brand", "int(id % 1100 = 7) AS price", "1 AS weight"
    )
    matrix_df = attribute_correlations(df, ["price"], ["brand"], "weight")
    assert_rows(
        matrix_df.groupBy(F.round("r", 9)).count(),
        [(1.0, 1), (-1 / 1_099, 1_101 * 1_100 // 2 - 1)],
    )
