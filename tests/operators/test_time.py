"""Tests for calendar operators, run extraction, sliding windows and threshold crossing times."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit, struct

from tablewright.operators import calendars, episodes
from tablewright.operators.repair import impute_nearest
from tablewright.operators.series import split_long_series
from tablewright.runtime import create_local_df
from tests.support import assert_rows, collect_column, evaluate_expression


def day(number: int) -> dt.date:
    return dt.date(2022, 1, 1) + dt.timedelta(number - 1)


def at(minutes: float) -> dt.datetime:
    return dt.datetime(2022, 1, 1, 6) + dt.timedelta(minutes=minutes)


@pytest.mark.parametrize(
    ("range_by", "lengths"), [(None, [3, 1, 1]), (["site"], [4, 4, 1]), ((), [9, 9, 9])]
)
def test_complete_calendar_uses_series_group_or_global_date_range(
    spark, range_by, lengths
):
    rows = [
        (1, "a", day(1), 5),
        (1, "a", day(3), 6),
        (1, "b", day(4), 7),
        (2, "c", day(9), 8),
    ]
    df = create_local_df(spark, rows, "site int, key string, d date, v int")
    completed_df = calendars.complete_calendar(
        df, ["site", "key"], "d", range_by=range_by
    )
    assert (
        collect_column(completed_df.groupBy("key").count(), "count", "key") == lengths
    )
    assert_rows(completed_df.dropna(), rows)


def test_find_missing_dates(spark):
    df = create_local_df(
        spark,
        [("a", day(1)), ("a", day(1)), ("a", day(4)), ("a", None), ("b", day(2))],
        "key string, d date",
    )
    assert_rows(
        calendars.find_missing_dates(df, ["key"], "d"), [("a", day(2)), ("a", day(3))]
    )


def test_overlapping_open_and_reversed_intervals_do_not_duplicate_rows(spark):
    intervals_df = create_local_df(
        spark,
        [(day(1), day(2)), (day(2), day(2)), (day(3), None), (day(5), day(4))],
        "a date, b date",
    )
    flagged_df = calendars.flag_in_intervals(
        create_local_df(spark, zip([None, *map(day, range(1, 6))]), "d date"),
        "d",
        intervals_df,
        "a",
        "b",
        "inside",
    )
    assert collect_column(flagged_df, "inside", "d") == [0, 1, 1, 0, 0, 0]


def test_readings_match_events_by_key_and_minute_bucket(spark):
    readings_df, events_df = (
        create_local_df(
            spark,
            [(key, at(minute)) for key, minute in rows],
            "key int, ts timestamp_ntz",
        )
        for rows in ([(1, 0), (1, 1), (2, 0)], [(1, 0.2), (1, 0.99)])
    )
    assert_rows(
        calendars.match_time_bucket(readings_df, events_df, ["key"], "ts"), [(1, at(0))]
    )


@pytest.mark.parametrize("season", [[2, -3, 1], [2, -3, 5, -4]])
def test_seasonal_decompose_recovers_known_trend_and_seasonality(spark, season):
    period = len(season)
    half_period = len(season) // 2
    rows = [("long", t, 0.5 * t + season[t % period]) for t in range(13)] + [
        ("short", t, 1.0) for t in range(2 * period - 1)
    ]
    components_df = calendars.seasonal_decompose(
        create_local_df(spark, rows, "key string, t int, v double"),
        ["key"],
        "t",
        "v",
        period,
    )
    expected = [
        (
            t,
            season[t % period],
            *((0.5 * t, 0) if half_period <= t < 13 - half_period else (None, None)),
        )
        for t in range(13)
    ]
    assert_rows(components_df.select("t", "seasonal", "trend", "residual"), expected)


def test_impute_nearest_matches_brute_force_search(spark):
    rng = np.random.default_rng(1)
    values = {
        n: None if rng.random() < 0.5 else float(rng.integers(100))
        for n in range(1, 60)
    }
    expected = [("void", day(1), None, 0, None)]
    for missing_day in (n for n, value in values.items() if value is None):
        neighbors = sorted(
            (abs(n - missing_day), n)
            for n, value in values.items()
            if value is not None
        )[:5]
        expected.append(
            (
                "a",
                day(missing_day),
                None,
                5,
                np.average(
                    [values[n] for _, n in neighbors],
                    weights=[1 / d for d, _ in neighbors],
                ),
            )
        )
    df = create_local_df(
        spark,
        [("a", day(n), v) for n, v in values.items()] + [("void", day(1), None)],
        "key string, d date, v double",
    )
    assert_rows(impute_nearest(df, ["key"], "d", "v", 5), expected)


@pytest.mark.parametrize(
    ("lead_in", "minutes"), [(False, [0, 15]), (True, [-15, 0, 15])]
)
def test_first_run_ends_at_first_long_gap(spark, lead_in, minutes):
    states = {-30: False, -15: None, 0: True, 15: True, 30: False, 45: True}
    df = create_local_df(
        spark,
        [(1, at(minute), is_running) for minute, is_running in states.items()],
        "key int, ts timestamp_ntz, running boolean",
    )
    assert collect_column(
        episodes.extract_first_run(df, ["key"], "ts", col("running"), 15, lead_in), "ts"
    ) == list(map(at, minutes))


def test_horizon_pairs_sum_effort_excluding_start_row(spark):
    df = create_local_df(
        spark,
        [(1, 0, 18, 5), (1, 1, 19, 10), (1, 2, 21, 15), (1, 3, 22, 1), (2, 0, 9, 9)],
        "run int, t int, v double, e double",
    )
    pairs_df = episodes.build_horizon_pairs(df, ["run"], "t", "v", "e", 2).select(
        "t", "horizon", "spent", "reached"
    )
    assert_rows(
        pairs_df,
        [(0, 1, 10, 19), (0, 2, 25, 21), (1, 1, 15, 21), (1, 2, 16, 22), (2, 1, 1, 22)],
    )


@pytest.mark.parametrize(
    ("look_back", "horizon", "stride"), [(3, 1, 1), (4, 2, 3), (1, 1, 5)]
)
def test_sliding_windows_are_complete_and_do_not_cross_series(
    spark, any_layout, look_back, horizon, stride
):
    lengths = {"a": 23, "b": 4}
    df = create_local_df(
        spark,
        [(key, t, t) for key, n in lengths.items() for t in range(n)],
        "key string, t int, v int",
    )
    windows_df = episodes.build_sliding_windows(
        *split_long_series(df, ["key"], ["t"]), "v", look_back, horizon, stride
    )
    expected = [
        (key, t, list(range(t - look_back, t)), list(range(t, t + horizon)))
        for key, n in lengths.items()
        for t in range(look_back, n - horizon + 1, stride)
    ]
    assert_rows(windows_df.select("key", "target_start", "inputs", "targets"), expected)


def test_crossing_time_interpolates_in_range_and_extrapolates_from_steep_points(spark):
    def make_curve(*values):
        return array(
            *[
                struct(lit(15 * n).alias("time"), lit(float(v)).alias("value"))
                for n, v in enumerate(values)
            ]
        )

    crossing_expr = episodes.crossing_time(make_curve(10, 12, 14, 18, 18.1), col("v"))
    assert evaluate_expression(
        spark, crossing_expr, [11, 14, 8, 22, None], "double"
    ) == [7.5, 30, -15, 60, None]
    assert evaluate_expression(
        spark, episodes.crossing_time(make_curve(20), col("v")), [19, 20, 21], "double"
    ) == [None, 0, None]


def test_long_run_produces_all_horizon_pairs(spark):
    run_df = spark.range(60).selectExpr(
        "1 AS run", "id AS ts", "double(id) AS level", "1D AS effort"
    )
    pairs_df = episodes.build_horizon_pairs(run_df, ["run"], "ts", "level", "effort")
    assert (
        pairs_df.filter("spent = horizon AND reached = level + horizon").count()
        == 60 * 59 // 2
    )
