"""Physical plan tests that catch performance regressions too small to measure on the sample tables."""

import re

from tablewright.models.classifier import Classifier, save_classifiers
from tablewright.operators.sheets import build_sheet_grid
from tablewright.plans.airline.fares import load_analysis_table
from tablewright.plans.airline.staging import (
    backfill_staging,
    load_staged,
    read_staging,
)
from tablewright.plans.airline.training import (
    build_training_table,
    filter_look_back_period,
)
from tablewright.plans.buildings.floors import load_floors
from tablewright.plans.buildings.warmups import heating_runs, summarize_runs
from tablewright.plans.greenhouse.messages import load_readings
from tablewright.plans.vision.classes import (
    INDEX_COLUMNS,
    load_class_images,
    score_images,
)
from tablewright.runtime import materialize, materialize_table
from tablewright.sources.versions import publishing
from tests.support import configured, get_final_plan


def test_fare_table_scans_bookings_once_with_cabin_filter_pushed_down(spark, data_dir):
    scans = [
        line
        for line in get_final_plan(load_analysis_table(spark, data_dir)).splitlines()
        if "FileScan" in line
    ]
    (bookings_scan,) = [scan for scan in scans if "sold_seats" in scan]
    assert "EqualTo(cabin_code,Y)" in bookings_scan


def test_repair_and_episode_detection_share_one_shuffle_after_deduplication(
    spark, data_dir
):
    plan = get_final_plan(summarize_runs(heating_runs(load_floors(spark, data_dir))))
    assert plan.count("Exchange hashpartitioning") == 2


def test_message_json_is_parsed_once(spark, data_dir):
    assert (
        get_final_plan(load_readings(spark, data_dir).filter("day_night = 1")).count(
            "from_json("
        )
        == 1
    )


def test_image_indexing_reads_only_path_column(spark, data_dir):
    plan = get_final_plan(load_class_images(spark, data_dir).select(INDEX_COLUMNS))
    assert re.findall(r"ReadSchema: (\S+)", plan) == ["struct<path:string>"]


def test_training_period_filter_is_pushed_down_to_bookings_scan(spark, data_dir):
    table = build_training_table(
        *filter_look_back_period(load_staged(spark, data_dir), "2021-12", 60).distinct()
    )
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        scans = [
            line
            for line in get_final_plan(table).splitlines()
            if "FileScan" in line and "sold_seats" in line
        ]
    assert scans and all(
        "GreaterThanOrEqual(capture_date,2021-11-01)" in scan for scan in scans
    )


def test_departure_month_partitions_outside_period_are_pruned(
    spark, data_dir, tmp_path
):
    backfill_staging(load_staged(spark, data_dir), str(tmp_path))
    for out_of_range_file in tmp_path.glob("flight/year=2021/month=1/*.parquet"):
        out_of_range_file.write_bytes(b"made unreadable for the test")
    assert (
        read_staging(spark, str(tmp_path), "2022-12", 60).flights.distinct().count() > 0
    )


def test_large_sheet_grid_joins_on_row_band_to_avoid_skew(spark):
    sheet = spark.range(20_000).selectExpr(
        "'f' AS file_path", "int(id) AS row_no", "1 AS col_no", "'x' AS cell"
    )
    sheet, columns = map(
        materialize,
        (sheet, spark.range(3).selectExpr("'f' AS file_path", "int(id) AS col_no")),
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        grid = build_sheet_grid(sheet, sheet.select("file_path", "row_no"), columns)
        assert (
            re.search(r"Join\S* \[file_path#\d+, _band#", get_final_plan(grid))
            and grid.count() == 60_000
        )


def test_all_image_datasets_are_scored_in_one_scan(spark, tmp_path):
    with publishing(spark, f"{tmp_path}/models") as model_dir:
        save_classifiers(
            spark,
            dict.fromkeys("012", Classifier(["a", "b"], [0, 0], [[0, 0], [1, 1]])),
            model_dir,
        )
    vectors = materialize_table(
        spark.range(4).selectExpr(
            "string(id) AS dataset", "array(double(id)) AS features"
        )
    )
    scored = score_images(vectors, f"{tmp_path}/models")
    assert (
        len(re.findall("FileScan.*features", get_final_plan(scored))) == 1
        and scored.count() == 3
    )
