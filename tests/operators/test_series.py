"""Tests for ordered series operators against pandas and NumPy, with and without splitting series into spans."""

import numpy as np
import pandas as pd
import pytest

from tablewright.operators import series as ops
from tablewright.operators.repair import interpolate, mask_faults, repair_readings
from tablewright.runtime import create_local_df
from tests.support import assert_rows, collect_column


@pytest.fixture(scope="module")
def frame():
    """Return a long series with short and very long gaps, plus all-null, single-row and null-key series."""
    rng = np.random.default_rng(0)
    long_series = np.where(rng.random(150) < 0.3, np.nan, rng.integers(0, 20, 150))
    long_series[:12] = long_series[60:95] = long_series[-9:] = np.nan
    values_by_key = {
        "long": long_series,
        "void": [np.nan] * 7,
        "one": [4.0],
        None: [1.0, np.nan, 3.0],
    }
    return pd.DataFrame(
        [
            (key, 3 * i, v)
            for key, values in values_by_key.items()
            for i, v in enumerate(values)
        ],
        columns=["key", "t", "v"],
    )


@pytest.fixture
def laid_out(spark, frame, any_layout):
    df, series = ops.split_long_series(
        create_local_df(spark, _rows(frame), "key string, t int, v double"),
        ["key"],
        ["t"],
    )
    assert (series.span is None) == (any_layout == "whole")
    return df, series


def _rows(frame: pd.DataFrame) -> list:
    return frame.astype(object).where(frame.notna(), None).values.tolist()


def _assert_matches_pandas(result_df, frame, **expected_cols):
    expected_pdf = frame[["key", "t"]].assign(**expected_cols)
    assert_rows(
        result_df.select(*expected_pdf.columns), _rows(expected_pdf), tolerance=1e-6
    )


def _group_values_by_key(frame):
    return frame.groupby("key", dropna=False).v


def _make_single_series(spark, values):
    return create_local_df(spark, enumerate(values), "t int, v double"), ops.Series(
        [], ["t"]
    )


def test_skewed_series_is_split_into_small_spans(spark):
    df = spark.range(150_000).selectExpr("if(id % 3 = 0, id % 50, 0) AS key", "id AS t")
    split_df, series = ops.split_long_series(df, ["key"], ["t"])
    assert max(collect_column(split_df.groupBy(series.piece).count(), "count")) < 25_000


def test_row_numbers_and_running_totals(laid_out, frame):
    df, series = laid_out
    result_df = ops.with_running_total(
        ops.number_rows(df, series, "at", "length"), series, "v", "so_far"
    )
    grouped = _group_values_by_key(frame.fillna({"v": 0}))
    _assert_matches_pandas(
        result_df,
        frame,
        at=grouped.cumcount() + 1,
        length=grouped.transform("size"),
        so_far=grouped.cumsum(),
    )


@pytest.mark.parametrize("ahead", [-1, 1, -2, 30])
def test_horizon_targets_match_pandas_shift(laid_out, frame, ahead):
    _assert_matches_pandas(
        ops.with_horizon_targets(*laid_out, ["v"], ahead),
        frame,
        v_target=_group_values_by_key(frame).shift(-ahead),
    )


def test_forward_and_backward_fill(laid_out, frame):
    _assert_matches_pandas(
        ops.forward_fill(*laid_out, ["v"]), frame, v=_group_values_by_key(frame).ffill()
    )
    _assert_matches_pandas(
        ops.forward_backward_fill(*laid_out, ["v"]),
        frame,
        v=_group_values_by_key(frame).transform(lambda v: v.ffill().bfill()),
    )


def test_linear_interpolation_keeps_leading_nulls_and_forward_fills_trailing_nulls(
    laid_out, frame
):
    _assert_matches_pandas(
        interpolate(*laid_out, {"v": 1}),
        frame,
        v=_group_values_by_key(frame).transform(pd.Series.interpolate),
    )


@pytest.mark.parametrize(("degree", "before", "after"), [(2, 2, 1), (3, 2, 2)])
def test_polynomial_interpolation_and_gap_lengths(
    laid_out, frame, degree, before, after
):
    def interpolate_with_polyfit(values):
        valid_idx = np.flatnonzero(values.notna())
        filled = values.to_numpy().copy()
        for i in np.flatnonzero(values.isna()):
            support_idx = [
                *valid_idx[valid_idx < i][-before:],
                *valid_idx[valid_idx > i][:after],
            ]
            if len(support_idx) == degree + 1:
                filled[i] = np.polyfit(
                    np.array(support_idx) - i, values.iloc[support_idx], degree
                )[-1]
        return filled

    def compute_gap_lengths(values):
        return (
            values.isna()
            .groupby(values.notna().cumsum())
            .transform("sum")
            .where(values.isna())
        )

    result_df = interpolate(*laid_out, {"v": degree}, gap_lengths=True)
    _assert_matches_pandas(
        result_df,
        frame,
        v=_group_values_by_key(frame).transform(interpolate_with_polyfit),
        v_gap_rows=_group_values_by_key(frame).transform(compute_gap_lengths),
    )


def test_spike_detection_uses_raw_values(spark):
    repaired_df = repair_readings(
        *_make_single_series(spark, [10, 11, 20, 13, 30, 31, 34]), 3, spikes=["v"]
    )
    assert collect_column(repaired_df, "v", "t") == [10, 11, 12, 13, 22, 31, 34]


def test_only_first_consecutive_zero_is_masked_as_dropout(spark):
    masked_df = mask_faults(
        *_make_single_series(spark, [20, 0, 0, 21, None, 0, 3, 0]), 3, dropouts=["v"]
    )
    assert collect_column(masked_df, "v", "t") == [20, None, 0, 21, None, 0, 3, 0]


def test_deltas_step_flags_and_lag_features(spark):
    df, series = _make_single_series(spark, [3, 5, 4, 9])
    assert collect_column(
        ops.cumulative_to_delta(df, series, "v", "d", at_start=df.v), "d", "t"
    ) == [3, 2, -1, 5]
    assert collect_column(
        ops.flag_steps(df, series, "v", "up", threshold=2), "up", "t"
    ) == [0, 0, 0, 1]
    assert_rows(ops.with_lag_features(df, series, "v", 2), [(2, 4, 3, 5), (3, 9, 5, 4)])
