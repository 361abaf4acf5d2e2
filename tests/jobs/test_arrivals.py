"""Tests that file ingestion matches the batch result regardless of arrival order, batching and restarts."""

import datetime as dt
import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from tablewright.plans.airline.staging import (
    DATASETS,
    ingest_airline_files,
    split_airline_archive,
)
from tablewright.plans.airline.training import snapshot_training_table
from tablewright.plans.prices import dashboard
from tablewright.plans.reports import arrivals
from tablewright.sources.files import read_csv
from tablewright.sources.sinks import write_csv, write_table
from tablewright.sources.tables import SCHEMAS, read_table
from tests.odd_tables import generate_dirty_tables
from tests.support import Run, assert_matches_definition, write_tables


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_dirty_tables(seed=3))


def _build_file_contents(df, partition_expr, write_fn, output_dir) -> list[bytes]:
    """Write `df` partitioned by `partition_expr` and return the file contents in shuffled order."""
    write_fn(df.withColumn("share", partition_expr), str(output_dir), ["share"])
    contents = [file.read_bytes() for file in sorted(output_dir.glob("*/part-*"))]
    random.Random(0).shuffle(contents)
    return contents


def _write_input_files(input_dir, contents: list[bytes], prefix: str = "file") -> None:
    input_dir.mkdir(parents=True, exist_ok=True)
    for content in contents:
        (input_dir / f"{prefix}_{len(list(input_dir.iterdir()))}").write_bytes(content)


def _fail_once_after(monkeypatch, module, handler_name: str) -> None:
    """Make the next micro-batch fail after all its writes but before it is committed to the checkpoint."""
    handler = getattr(module, handler_name)

    def write_then_fail(*args):
        monkeypatch.setattr(module, handler_name, handler)
        handler(*args)
        raise InterruptedError("stopped for the test")

    monkeypatch.setattr(module, handler_name, write_then_fail)


def test_archive_split_is_lossless_and_idempotent(spark, tables, tmp_path):
    for dataset in DATASETS:
        parts = _build_file_contents(
            read_table(spark, tables, dataset.table),
            monotonically_increasing_id() % 2,
            write_csv,
            tmp_path / dataset.name,
        )
        _write_input_files(tmp_path / "exports", parts, prefix=f"bulk_{dataset.name}")
    for _ in range(2):
        run = Run(
            split_airline_archive(spark, f"{tmp_path}/exports", f"{tmp_path}/out"),
            tmp_path / "out",
        )
    assert_matches_definition(run.result, "airline_archive_split", tables)
    coupons = run.frame.query("dataset == 'coupon'")
    assert (
        len(run.csv("quarantine/undated_coupons"))
        == coupons[coupons.year.isna()].rows_out.item()
    )
    assert (
        len(run.csv("archive/coupon")) == coupons.dropna(subset="year").rows_out.sum()
    )
    archived = read_csv(spark, f"{run.out}/archive/flight", SCHEMAS["flights"])
    assert read_table(spark, tables, "flights").subtract(archived).isEmpty()


def test_airline_files_are_staged_exactly_once_and_feed_training_table(
    spark, tables, tmp_path
):
    partition_expr = monotonically_increasing_id() % 3
    files = {
        d.name: _build_file_contents(
            read_table(spark, tables, d.table),
            partition_expr,
            write_csv,
            tmp_path / d.name,
        )
        for d in DATASETS
    }
    for month, file_slice in [
        ("2022/12", slice(0, 1)),
        ("2021/03", slice(1, 3)),
        ("2023/01", slice(0, 0)),
    ]:
        for name, contents in files.items():
            _write_input_files(
                tmp_path / "landing" / name / month, contents[file_slice]
            )
        run = Run(
            ingest_airline_files(
                spark, f"{tmp_path}/landing", tables, f"{tmp_path}/out", 1
            ),
            tmp_path / "out",
        )
    assert_matches_definition(run.result, "staged_coupons", tables)
    assert set(
        run.table("quarantine/arriving_coupons")
        .groupby(["source_year", "source_month"])
        .groups
    ) == {(2021, 3), (2022, 12)}
    assert list(run.out.glob("staging/flight/year=2022/month=1/day=2"))
    training = snapshot_training_table(
        spark, f"{run.out}/staging", f"{tmp_path}/snapshots"
    )
    assert_matches_definition(training, "fare_training_table", tables)


def test_price_corrections_take_precedence_when_received_out_of_order(
    spark, tables, tmp_path, monkeypatch
):
    def ingest():
        return dashboard.ingest_price_deliveries(
            spark, f"{tmp_path}/landing", f"{tmp_path}/out"
        )

    deliveries = read_table(spark, tables, "market_prices")
    unrelated_partition = tmp_path / "out/prices/tag=plan/year=2022/month=1/bucket=0"
    write_table(
        deliveries.select("board_id", "trade_date", "grade", "source_file"),
        str(unrelated_partition),
    )
    original_files = set(unrelated_partition.iterdir())
    for name in "bcab":
        _write_input_files(
            tmp_path / "landing",
            _build_file_contents(
                deliveries.filter(col("source_file") == name),
                lit(0),
                write_csv,
                tmp_path / name,
            ),
        )
        if name == "c":
            _fail_once_after(monkeypatch, dashboard, "apply_deliveries")
            with pytest.raises(StreamingQueryException, match="stopped for the test"):
                ingest()
        else:
            table = ingest()
    assert_matches_definition(table, "actual_prices", tables)
    assert set(unrelated_partition.iterdir()) == original_files
    quarantined = Run(table, tmp_path / "out").table("quarantine/price_deliveries")
    assert (
        len(quarantined)
        == deliveries.filter("trade_date IS NULL OR grade IS NULL").count()
    )


def test_delivery_can_span_multiple_micro_batches(spark, tables, tmp_path):
    deliveries = read_table(spark, tables, "market_prices")
    _write_input_files(
        tmp_path / "landing",
        _build_file_contents(
            deliveries, monotonically_increasing_id() % 2, write_csv, tmp_path / "parts"
        ),
    )
    table = dashboard.ingest_price_deliveries(
        spark, f"{tmp_path}/landing", f"{tmp_path}/out", files_per_batch=1
    )
    assert_matches_definition(table, "actual_prices", tables)


def test_correction_rewrites_only_affected_bucket(spark, tmp_path):
    def apply_delivery(name, *boards):
        rows = [
            {
                "board_id": b,
                "source_file": name,
                "trade_date": dt.date(2022, 1, 1),
                "grade": "1",
            }
            for b in boards
        ]
        input_dir = write_tables(tmp_path / name, market_prices=rows)
        dashboard.apply_deliveries(
            read_table(spark, input_dir, "market_prices"), f"{tmp_path}/out"
        )
        return set(tmp_path.glob("out/prices/**/*.parquet"))

    assert {
        file.parent.name
        for file in apply_delivery("a", 1, 100) & apply_delivery("b", 100)
    } == {"bucket=0"}


@pytest.mark.parametrize(
    ("ingest", "handler", "definition"),
    [
        (arrivals.ingest_vehicle_sales, "apply_domestic_reports", "vehicle_sales"),
        (arrivals.ingest_report_quality, "log_report_quality", "report_quality_log"),
    ],
)
def test_report_ingestion_handles_late_files_duplicates_and_restarts(
    spark, tables, tmp_path, monkeypatch, ingest, handler, definition
):
    files = _build_file_contents(
        read_table(spark, tables, "report_cells"),
        F.abs(F.hash("file_path") % 3),
        write_table,
        tmp_path / "parts",
    )
    _write_input_files(tmp_path / "landing", files[:2])
    _fail_once_after(monkeypatch, arrivals, handler)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        ingest(spark, f"{tmp_path}/landing", tables, f"{tmp_path}/out")
    _write_input_files(tmp_path / "landing", files[1:])
    assert_matches_definition(
        ingest(spark, f"{tmp_path}/landing", tables, f"{tmp_path}/out"),
        definition,
        tables,
    )
