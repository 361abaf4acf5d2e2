"""Tests for the building jobs against the sample tables."""

import numpy as np
import pytest

from tablewright.plans.buildings import JOBS
from tablewright.plans.buildings.curves import FIRST_TEST_DAY
from tablewright.plans.buildings.floors import FLOOR_KEYS
from tablewright.plans.buildings.warmups import EPISODE_KEYS, warmup_validation_set
from tests.support import (
    assert_matches_definition,
    assert_rows,
    get_sql_defined_job_names,
    mae,
    run_sql,
    assert_same_rows,
)


@pytest.mark.parametrize("name", get_sql_defined_job_names(JOBS))
def test_result_matches_sql_definition(runs, data_dir, name):
    assert_matches_definition(runs[name].result, name, data_dir)


def test_repairs_are_counted_and_null_timestamps_quarantined(runs, data_dir):
    run = runs["hvac_floor_readings"]
    null_timestamp_rows = run_sql(
        "SELECT reading_id FROM hvac_readings WHERE ts IS NULL", data_dir
    ).df()
    assert_same_rows(
        run.table("quarantine/hvac_readings"), null_timestamp_rows, ["reading_id"]
    )
    assert (
        run.table("floor_repairs")
        .eval("spikes > 0 and dropouts >= dropouts_filled > 0")
        .all()
    )


def test_episodes_are_exported_per_floor_and_split(runs):
    run = runs["heating_episodes"]
    assert len(run.table("heating_runs")) == run.frame.n_readings.sum()
    assert len(run.csv("heating_episodes/floor=2F/split=test")) == len(
        run.frame.query("floor == '2F' and split == 'test'")
    )


def test_heating_time_model_beats_per_floor_mean_baseline(runs, defined):
    rows = runs["heating_time_model"].frame
    assert_same_rows(
        rows,
        defined("heating_episodes").dropna(),
        [*EPISODE_KEYS, "split", "operation_time"],
    )
    test = rows[rows.split == "test"]
    means = rows[rows.split == "train"].groupby("floor").operation_time.mean()
    assert mae(test.operation_time, test.predicted_minutes) < mae(
        test.operation_time, test.floor.map(means)
    )
    assert len(runs["heating_time_model"].table("heating_time_errors")) == 6


def test_pair_model_exceeds_r2_threshold_on_test_split(runs, defined):
    rows = runs["heating_pair_model"].frame
    assert rows.n_rows.sum() == len(defined("heating_horizon_pairs").dropna())
    assert (rows[rows.split == "test"].r2 > 0.5).all()


def test_day_ahead_forecast_beats_weekly_mean_baseline(runs, defined):
    samples = (
        defined("hvac_sequence_samples")
        .query("split == 'test'")
        .sort_values([*FLOOR_KEYS, "target_date"])
    )
    inputs = np.stack(samples.inputs)
    targets = np.stack(samples.targets)
    curves = runs["hvac_day_ahead_forecast"].frame.sort_values([*FLOOR_KEYS, "ts"])
    assert np.allclose(curves.actual, targets.ravel())
    assert (curves.ts.dt.hour * 4 + curves.ts.dt.minute // 15 == curves.step).all()
    assert mae(curves.actual, curves.predicted) < mae(
        targets, inputs.mean(axis=1, keepdims=True)
    )


def _rise_time_minutes(curve, start_temp: float, target_temp: float) -> float | None:
    """Return the approximate minutes between two temperatures on the curve's first rise at or after 05:00."""
    values = np.round(curve, 2)
    rising_steps = [step for step in range(20, 96) if values[step] > values[step - 1]]
    ramp_steps = [
        step for i, step in enumerate(rising_steps) if step == rising_steps[0] + i
    ]
    steep_steps = [
        step
        for step in ramp_steps[1:]
        if values[step - 1] <= 0.95 * values[step] + 1e-9
    ]

    def estimate_step(temperature):
        if (
            ramp_steps
            and values[ramp_steps[0]] <= temperature <= values[ramp_steps[-1]]
        ):
            return np.interp(temperature, values[ramp_steps], ramp_steps)
        if len(steep_steps) < 2:
            return np.nan
        a, b = (
            steep_steps[:2] if temperature < values[ramp_steps[0]] else steep_steps[-2:]
        )
        return a + (temperature - values[a]) * (b - a) / (values[b] - values[a])

    minutes = 15 * (
        estimate_step(round(target_temp, 9)) - estimate_step(round(start_temp, 9))
    )
    return None if np.isnan(minutes) else pytest.approx(minutes)


def test_warmup_times_are_derived_from_forecast_curves(runs, defined):
    run = runs["heating_time_from_forecast"]
    points = runs["hvac_day_ahead_forecast"].frame.sort_values("ts")
    test_days = defined("heating_time_to_target").loc[
        lambda df: df.episode_date >= FIRST_TEST_DAY
    ]
    assert_same_rows(
        run.frame,
        test_days,
        [*EPISODE_KEYS, "start_temp", "target_temp", "operation_time"],
    )
    curves = points.groupby([*FLOOR_KEYS, points.ts.dt.date]).predicted.agg(list)
    for row in run.result.collect():
        assert row.curve == pytest.approx(curves[tuple(row[:3])])
        assert row.predicted_minutes == _rise_time_minutes(
            row.curve, row.start_temp, row.target_temp
        )
    assert (
        run.table("forecast_warmup_errors").max_error.max() == run.frame.error.max() > 0
    )


def test_downstream_job_requires_only_persisted_floor_readings(spark, runs):
    floors_dir = str(runs["hvac_floor_readings"].out)
    assert_rows(
        warmup_validation_set(spark, floors_dir), runs["warmup_validation_set"].result
    )


def test_idle_model_beats_mean_baseline_and_reports_confidence_band(runs, defined):
    rows = runs["idle_temperature_model"].frame
    train = rows[rows.split == "train"]
    test = rows[rows.split == "test"]
    assert_same_rows(rows, defined("idle_readings"), [*FLOOR_KEYS, "ts", "return_temp"])
    assert 0.25 < len(test) / len(rows) < 0.35
    assert mae(test.return_temp, test.predicted) < mae(
        test.return_temp, train.return_temp.mean()
    )
    assert np.allclose(
        rows.band_high - rows.predicted,
        1.96 * abs(test.return_temp - test.predicted).sem(),
        rtol=1e-3,
    )
