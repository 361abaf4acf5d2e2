"""Tests for partition sizing of heating-day readings and temperature curves."""

import re

import pytest
from pyspark.sql.types import StructType

from tablewright.plans.buildings import curves
from tablewright.runtime import get_shuffle_partitions
from tablewright.sources.tables import SCHEMAS
from tests.support import assert_rows, get_final_plan


@pytest.fixture(scope="module")
def readings_dir(spark, tmp_path_factory):
    """Write ten full days of readings for three buildings in each of two winters, rising daily from midnight."""
    folder = tmp_path_factory.mktemp("readings")
    schema = StructType.fromDDL(SCHEMAS["hvac_readings"])
    minutes = "int(id % 960 * 15 + id div 2880 * 365 * 1440)"
    raw_readings = spark.range(5_760, numPartitions=1).selectExpr(
        "id AS reading_id",
        "id div 960 % 3 AS building_id",
        f"timestampadd(MINUTE, {minutes}, timestamp_ntz'2022-01-01 00:00:00') AS ts",
        *[f"10 + id % 96 / 8 AS {name}" for name in schema.names[3:]],
    )
    raw_readings.to(schema).write.parquet(f"{folder}/hvac_readings.parquet")
    return str(folder)


def _get_resized_shuffle_keys(spark, monkeypatch, job, readings_dir) -> list[str]:
    """Lower `POINTS_PER_TASK` and return the keys of shuffles that exceed the session's partition count.

    Also assert that the job's output is unchanged.
    """
    monkeypatch.setattr(curves, "_with_stored_errors", lambda estimates, _: estimates)
    expected = job(spark, readings_dir).collect()
    monkeypatch.setattr(curves, "POINTS_PER_TASK", 800)
    estimates = job(spark, readings_dir)
    shuffles = re.findall(
        r"hashpartitioning\((.*), (\d+)\), REPARTITION_BY_NUM",
        get_final_plan(estimates),
    )
    assert expected
    assert_rows(estimates, expected, tolerance=1e-6)
    return [
        keys
        for keys, num_partitions in shuffles
        if int(num_partitions) > get_shuffle_partitions(spark)
    ]


def test_partition_count_scales_with_readings_and_curve_points(
    spark, monkeypatch, readings_dir
):
    shuffles = _get_resized_shuffle_keys(
        spark, monkeypatch, curves.heating_time_to_target, readings_dir
    )
    assert {"episode_date" in keys for keys in shuffles} == {False, True}


def test_partition_count_scales_for_forecast_curve_aggregation_and_search(
    spark, monkeypatch, readings_dir
):
    shuffles = _get_resized_shuffle_keys(
        spark, monkeypatch, curves.heating_time_from_forecast, readings_dir
    )
    assert sum("episode_date" in keys for keys in shuffles) >= 2
