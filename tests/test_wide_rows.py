"""Tests that wide-row jobs limit codegen method size so generated methods can be JIT-compiled."""

import pytest

from tablewright.plans.greenhouse import prediction
from tablewright.runtime import METHOD_SIZE_SETTING, on_wide_rows


def fail_with_the_limit(spark, *_):
    raise LookupError(spark.conf.get(METHOD_SIZE_SETTING))


@pytest.mark.parametrize(
    "job",
    [prediction.telemetry_multi_target_model, prediction.telemetry_feature_importance],
)
def test_climate_model_jobs_set_method_size_limit_and_unset_it_on_failure(
    spark, monkeypatch, job
):
    monkeypatch.setattr(prediction, "load_experiment", fail_with_the_limit)
    with pytest.raises(LookupError, match="^8000$"):
        job(spark, "unused")
    assert spark.conf.get(METHOD_SIZE_SETTING, None) is None


def test_method_size_limit_persists_after_nested_job_and_respects_session_override(
    spark,
):
    @on_wide_rows
    def get_limit_after_nested_job(session):
        on_wide_rows(lambda _: None)(session)
        return session.conf.get(METHOD_SIZE_SETTING)

    session = spark.newSession()
    assert get_limit_after_nested_job(session) == "8000"
    session.conf.set(METHOD_SIZE_SETTING, "20000")
    assert (
        get_limit_after_nested_job(session)
        == session.conf.get(METHOD_SIZE_SETTING)
        == "20000"
    )
