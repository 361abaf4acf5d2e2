"""Tests for partition sizing of readings from many buildings."""

from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from tablewright.plans.buildings import floors
from tablewright.sources.tables import SCHEMAS
from tests.support import assert_rows


def test_partition_count_scales_with_readings_without_changing_repairs(
    spark, monkeypatch
):
    sensor_columns = StructType.fromDDL(SCHEMAS["hvac_readings"]).names[3:]
    raw_readings = spark.range(2_000).selectExpr(
        "id AS reading_id",
        "id div 10 AS building_id",
        "timestampadd(MINUTE, int(id % 9 * 15), timestamp_ntz'2022-01-01 00:00:00') AS ts",
        *[f"double(id % 7 * 2) AS {name}" for name in sensor_columns],
    )
    expected = floors.repair_floor_readings(raw_readings).readings.collect()
    monkeypatch.setattr(floors, "READINGS_PER_TASK", 50)
    readings = floors.repair_floor_readings(raw_readings).readings
    assert_rows(readings, map(tuple, expected))
    assert (
        readings.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < len(expected) / 12
    )
