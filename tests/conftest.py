"""Shared pytest fixtures for the Spark session and sample data."""

import os

import pytest

from tablewright.operators.series import SHORT_SERIES_CONF_KEY
from tablewright.session import build_session
from tests.support import configured


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "UTC",
        "spark.driver.memory": "6g",
        # Thousands of generated classes would fill the default code cache.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC -XX:+UseTransparentHugePages",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(params=["whole", "in spans"])
def any_layout(request, spark):
    """Run a test twice: once with series unsplit, and once with even the shortest series partitioned into spans."""
    with configured(
        spark, {SHORT_SERIES_CONF_KEY: "1"} if request.param == "in spans" else {}
    ):
        yield request.param
