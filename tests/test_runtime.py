"""Tests for shared storage, bounded collects and the CLI."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from tablewright.cli import main
from tablewright.jobs import JOBS
from tablewright.runtime import (
    collect_bounded,
    map_concurrently,
    materialize_table,
    resolve_output_dir,
    get_shared_dir,
)


def _make_fake_session(
    master: str, configured_dir: str | None, current_dir: str | None = None
):
    """Build a fake SparkSession that records the directories passed to `setCheckpointDir`."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: current_dir,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context,
        conf={"spark.checkpoint.dir": configured_dir},
        chosen=checkpoint_dirs,
    )


@pytest.mark.parametrize(
    ("current", "chosen"),
    [
        (None, ["hdfs:///shared"]),
        ("file:/local/1", ["hdfs:///shared"]),
        ("hdfs://names:8020/shared/1", []),
    ],
)
def test_shared_dir_uses_configured_checkpoint_dir(current, chosen):
    session = _make_fake_session("yarn", "hdfs:///shared/", current)
    assert get_shared_dir(session) == "hdfs:///shared"
    assert session.chosen == chosen


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(_make_fake_session("yarn", None))


def test_each_run_gets_unique_dir_on_shared_storage(spark):
    first_dir = resolve_output_dir(spark)
    second_dir = resolve_output_dir(spark)
    assert first_dir != second_dir and first_dir.startswith(get_shared_dir(spark))
    assert all(
        get_shared_dir(spark).removeprefix("file:") in file
        for file in materialize_table(spark.range(3)).inputFiles()
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 2 rows"):
        collect_bounded(spark.range(3), 2, "rows")


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0])


def test_cli_runs_job_and_writes_result(spark, data_dir, tmp_path):
    main(
        [
            "shortest_sales_windows",
            "--data-dir",
            data_dir,
            "--k",
            "3",
            "--result-dir",
            str(tmp_path),
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/shortest_sales_windows").count() == 3
