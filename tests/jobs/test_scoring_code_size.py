"""Test that scoring with a saved climate model keeps generated methods small enough for JIT compilation."""

import pytest

from tablewright.plans.greenhouse import prediction
from tests.test_wide_rows import fail_with_the_limit


def test_score_readings_applies_codegen_method_size_limit(spark, monkeypatch):
    monkeypatch.setattr(prediction, "latest_version", fail_with_the_limit)
    with pytest.raises(LookupError, match="^8000$"):
        prediction.score_readings(spark, "unused", "unused")
