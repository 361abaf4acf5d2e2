"""Shared job fixtures. Each domain's test module defines `JOBS`, which run once against the sample tables."""

import pytest

from tablewright.plans.definitions import load_sql_definition
from tests.support import ConcurrentJobRunner, run_sql, get_table_only_jobs


@pytest.fixture(scope="module")
def runs(request, spark, data_dir, tmp_path_factory):
    return ConcurrentJobRunner(
        spark,
        data_dir,
        tmp_path_factory.mktemp("out"),
        get_table_only_jobs(request.module.JOBS),
    )


@pytest.fixture(scope="module")
def defined(data_dir):
    """Return a function that evaluates a named SQL definition as a pandas DataFrame."""
    return lambda name: run_sql(load_sql_definition(name), data_dir).df(
        date_as_object=True
    )
