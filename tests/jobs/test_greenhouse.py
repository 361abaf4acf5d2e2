"""Tests for the greenhouse jobs against the sample tables."""

import numpy as np
import pytest

from tablewright.plans.greenhouse import JOBS
from tablewright.plans.greenhouse.climate import CLIMATE_FIELDS
from tablewright.plans.greenhouse.messages import FIELDS, READING_KEY_COLUMNS
from tablewright.plans.greenhouse.prediction import load_experiment, score_readings
from tablewright.runtime import map_concurrently
from tablewright.sources.sinks import write_table
from tests.support import (
    assert_matches_definition,
    assert_rows,
    get_sql_defined_job_names,
)


@pytest.mark.parametrize("name", get_sql_defined_job_names(JOBS))
def test_result_matches_sql_definition(runs, data_dir, name):
    assert_matches_definition(runs[name].result, name, data_dir)


def test_invalid_messages_are_quarantined_with_reason(runs):
    quarantined = runs["telemetry_flatten"].table("quarantine/greenhouse_feed")
    assert set(quarantined.reason) == {"not a complete JSON object", "no real time"}
    assert quarantined.data.notna().all()


def test_constant_and_empty_fields_are_reported_and_excluded_from_training(runs):
    drop_reasons = {"sensor_soil_ec_1": "constant", "sensor_soil_ph_1": "empty"}
    assert (
        dict(runs["telemetry_column_profile"].table("telemetry_fields_to_drop").values)
        == drop_reasons
    )
    run = runs["telemetry_training_table"]
    assert (
        dict(
            run.table("telemetry_preparation/columns")[["field", "dropped_as"]]
            .dropna()
            .values
        )
        == drop_reasons
    )
    assert len(
        run.table("telemetry_preparation/ranges").query("scaler == 'features'")
    ) == len(run.frame.features[0])


def test_stored_outliers_match_summary_counts(runs):
    run = runs["telemetry_outliers"]
    stored = run.table("telemetry_outlying_readings")
    assert (stored.iqr_outlier.sum(), stored.z_outlier.sum()) == (
        run.frame.iqr_outliers.sum(),
        run.frame.z_outliers.sum(),
    )
    assert len(run.csv("telemetry_outlier_summary")) == len(run.frame)


def test_approximate_quartiles_are_within_rank_tolerance(runs, defined):
    groups = (
        defined("telemetry_values")
        .query("continuous")
        .dropna()
        .groupby(["gsm_key", "field"])
        .v
    )
    rows = runs["telemetry_quartiles_approx"].result.collect()
    assert len(rows) == groups.ngroups
    for row in rows:
        values = groups.get_group((row.gsm_key, row.field))
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for quantile, estimate in zip((0.25, 0.5, 0.75), (row.q1, row.q2, row.q3)):
            assert (
                (values < estimate).mean() - 0.005
                <= quantile
                <= (values <= estimate).mean() + 0.005
            )


def test_climate_model_beats_mean_baseline(runs, defined):
    run = runs["telemetry_multi_target_model"]
    table = defined("telemetry_training_table").sort_values(READING_KEY_COLUMNS)
    ranges = runs["telemetry_training_table"].table("telemetry_preparation/ranges")
    ranges = ranges.query("scaler == 'targets'").sort_values("feature")
    train, test = (
        np.stack(table[table.split == split].targets) * ranges.divisor.values
        + ranges.centre.values
        for split in ("train", "test")
    )
    scored = run.frame.pivot(index=READING_KEY_COLUMNS, columns="target").sort_index()
    assert np.allclose(scored.actual, test)
    assert (
        abs(scored.predicted - test).mean(axis=0)
        / abs(train.mean(axis=0) - test).mean(axis=0)
    ).mean() < 0.9

    errors = run.table("climate_model/*/errors")
    assert len(errors) == 11
    assert errors[errors.target.isna()].mse.item() == pytest.approx(
        ((scored.predicted - test) ** 2).values.mean()
    )


def test_gap_fill_preserves_non_null_values(runs):
    measured = (
        runs["telemetry_flatten"].frame.set_index(READING_KEY_COLUMNS).sort_index()
    )
    filled = (
        runs["telemetry_gap_fill"]
        .table("telemetry_filled")
        .set_index(READING_KEY_COLUMNS)
        .sort_index()[measured.columns]
    )
    assert ((filled.values == measured.values) | measured.isna().values).all()
    assert (
        filled.count().sum() - measured.count().sum()
        == runs["telemetry_gap_fill"].frame.filled.count()
    )


def test_holdout_values_do_not_leak_into_training_data(spark, tmp_path):
    def build_experiment(test_offset: int):
        # The last training reading is null, so imputing it would require readings from the test split.
        value = f"if(id = 79, NULL, double(id % 7 + if(id >= 80, {test_offset}, 0)))"
        minute = "timestamp_ntz'2022-01-01' + make_dt_interval(0, 0, int(id)) AS event_date_min"
        readings = spark.range(100).selectExpr(
            "1L AS controller_id", minute, *[f"{value} AS {f}" for f in FIELDS]
        )
        write_table(readings, f"{tmp_path}/{test_offset}/telemetry")
        return load_experiment(spark, f"{tmp_path}/{test_offset}", horizon=5)

    original, perturbed = map_concurrently(spark, build_experiment, [0, 500])
    assert (
        original.preparation == perturbed.preparation
        and original.training.count() == 74
    )
    assert_rows(original.training, perturbed.training, tolerance=0)


def test_saved_model_scores_all_complete_readings_and_reproduces_predictions(runs):
    run = runs["telemetry_batch_scoring"]
    filled = runs["telemetry_gap_fill"].table("telemetry_filled")
    filled = (
        filled.set_index(READING_KEY_COLUMNS)
        .sort_index()[FIELDS]
        .drop(columns=["sensor_soil_ec_1", "sensor_soil_ph_1"])
    )
    is_complete = filled.notna().all(axis=1)
    scored = run.frame.pivot(index=READING_KEY_COLUMNS, columns="target").sort_index()
    assert np.allclose(
        scored.current_value, filled[is_complete][CLIMATE_FIELDS]
    ) and np.isfinite(scored.predicted).all(axis=None)
    assert np.allclose(
        scored.actual,
        filled.groupby("controller_id").shift(-30)[is_complete][CLIMATE_FIELDS],
        equal_nan=True,
    )
    expected = runs["telemetry_multi_target_model"].frame
    joined = expected.merge(run.frame, on=[*READING_KEY_COLUMNS, "target"])
    assert len(joined) == len(expected) and np.allclose(
        joined.predicted_x, joined.predicted_y, rtol=1e-9
    )
    assert {f"version={name}" for name in run.frame.model_version} == {
        path.name for path in run.out.glob("climate_model/*")
    }


def test_scoring_raises_when_model_is_missing(spark, data_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="No finished version"):
        score_readings(spark, data_dir, str(tmp_path))


def test_tree_models_beat_mean_baseline_and_rely_on_sensor_features(runs):
    rows = runs["telemetry_feature_importance"].frame.sort_values("rank")
    targets = rows.groupby("target")
    assert list(targets.groups) == CLIMATE_FIELDS and np.allclose(
        targets.importance.sum(), 1
    )
    assert (
        targets.importance.is_monotonic_decreasing.all()
        and (rows.test_rmse / rows.baseline_rmse).mean() < 0.9
    )
    assert rows[rows.feature.str.startswith("sensor_")].importance.sum() > 5
    assert all(
        ("co2" in row.target) == ("co2" in row.feature)
        for row in targets.head(1).itertuples()
    )
