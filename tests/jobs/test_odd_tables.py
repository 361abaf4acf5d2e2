"""Tests for jobs on dirty tables (ties, duplicates, invalid values) with large-data code paths forced on."""

import math

import pytest

from tablewright.jobs import JOBS
from tablewright.operators.series import SHORT_SERIES_CONF_KEY
from tablewright.plans.definitions import load_sql_definition
from tests.odd_tables import generate_dirty_tables
from tests.support import (
    ConcurrentJobRunner,
    assert_rows,
    configured,
    get_sql_defined_job_names,
    run_sql,
    get_table_only_jobs,
    write_tables,
)

# Split long series into chunks, disable auto-broadcast joins, and use a time zone whose DST gap occurs in the data.
CLUSTER_LIKE_SETTINGS = {
    SHORT_SERIES_CONF_KEY: "40",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_dirty_tables(seed=1))


@pytest.fixture(scope="module")
def runs(spark, odd_dir, tmp_path_factory):
    with configured(spark, CLUSTER_LIKE_SETTINGS):
        return ConcurrentJobRunner(
            spark, odd_dir, tmp_path_factory.mktemp("out"), get_table_only_jobs(JOBS)
        )


@pytest.mark.parametrize(
    "name",
    sorted(
        {job.__name__ for job in get_table_only_jobs(JOBS)}
        - set(get_sql_defined_job_names(JOBS))
    ),
)
def test_jobs_without_sql_definition_return_finite_values(runs, name):
    rows = runs[name].result.collect()
    assert rows and all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )


@pytest.mark.parametrize(
    ("name", "definition", "condition"),
    [
        ("fare_model_training", "fare_training_table", "true"),
        ("fare_batch_scoring", "scored_snapshots", "true"),
        ("fare_clusters", "fare_analysis_table", "true"),
        ("fare_cluster_regression", "fare_analysis_table", "year IN (2021, 2022)"),
        ("heating_time_model", "heating_episodes", "COLUMNS(*) IS NOT NULL"),
        ("idle_temperature_model", "idle_readings", "true"),
        (
            "image_classifier",
            "image_feature_vectors",
            "split = 'val' AND dataset IN ('defect', 'scalp')",
        ),
    ],
)
def test_scored_rows_match_sql_definition(runs, odd_dir, name, definition, condition):
    expected = run_sql(
        f"SELECT * FROM ({load_sql_definition(definition)}) WHERE {condition}", odd_dir
    )
    common_columns = [
        column for column in expected.columns if column in runs[name].result.columns
    ]
    assert_rows(
        runs[name].result.select(common_columns),
        expected.select(*common_columns).fetchall(),
    )
    assert runs[name].frame.notna().all(axis=None)
