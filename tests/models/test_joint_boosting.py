"""Tests for joint boosting, which fits all targets in shared passes over a large table."""

import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import expr

from tablewright.models import boosted_trees, joint_boosting
from tablewright.models.boosted_trees import (
    BoostedTrees,
    BoostSettings,
    fit_boosted_trees,
)
from tests.support import assert_rows

FEATURES = {
    "fine": "pmod(xxhash64(id, 1), 5000) / 1000 - 2",
    "coarse": "pmod(xxhash64(id, 2), 9)",
    "flag": "int(id % 11 = 0)",
    "flat": "3",
}
TARGETS = {
    "wave": "sin(fine * 2) * coarse + 3 * flag + pmod(xxhash64(id, 3), 997) / 500",
    "noise": "pmod(xxhash64(id, 4), 9973) / 1e4",
    "constant": "2D",
}


@pytest.mark.parametrize(
    "rows, validates", [(16_000, "if(id % 97 = 0, NULL, id % 5 = 0)"), (900, "false")]
)
def test_joint_fit_matches_separate_fits(spark, monkeypatch, tmp_path, rows, validates):
    df = spark.range(rows).selectExpr(
        "id", *[f"{sql} AS {name}" for name, sql in (FEATURES | TARGETS).items()]
    )
    fit_args = (
        df,
        list(FEATURES),
        list(TARGETS),
        expr(validates),
        BoostSettings(max_trees=5, depth=3),
    )
    separate_fit = fit_boosted_trees(*fit_args)

    monkeypatch.setattr(boosted_trees, "JOINT_FIT_ROWS", 0)
    monkeypatch.setattr(joint_boosting, "TREES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(
        GBTRegressor, "fit", lambda *_: pytest.fail("A target was fitted on its own.")
    )
    fit_boosted_trees(*fit_args).save(spark, str(tmp_path))
    joint_fit = BoostedTrees.load(spark, str(tmp_path))

    for target in TARGETS:
        assert (
            joint_fit.models[target].treeWeights
            == separate_fit.models[target].treeWeights
        )
        assert joint_fit.importances()[target] == pytest.approx(
            separate_fit.importances()[target]
        )
    assert_rows(
        joint_fit.predict(df.filter("id < 900")),
        separate_fit.predict(df.filter("id < 900")),
    )
