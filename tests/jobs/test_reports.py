"""Tests for the spreadsheet report jobs against the sample tables."""

import pytest

from tablewright.plans.reports import JOBS
from tablewright.plans.reports.vehicles import (
    vehicle_master_refresh,
    build_yearly_summary,
)
from tablewright.runtime import create_local_df
from tablewright.sources.tables import table_path
from tests.support import (
    assert_matches_definition,
    assert_rows,
    get_sql_defined_job_names,
    mae,
    run_sql,
    assert_same_rows,
)


@pytest.mark.parametrize("name", get_sql_defined_job_names(JOBS))
def test_result_matches_sql_definition(runs, data_dir, name):
    assert_matches_definition(runs[name].result, name, data_dir)


@pytest.mark.parametrize("kind", ["domestic", "import"])
def test_each_file_is_either_stored_or_quarantined(runs, kind):
    run = runs[f"{kind}_report_load"]
    rows = run.frame
    assert_same_rows(
        run.table(f"{kind}_reports"),
        rows[rows.accepted],
        ["file_path", "row_no", "year", "month"],
    )
    assert (
        set(run.table(f"quarantine/{kind}_reports").file_path)
        == set(rows[~rows.accepted].file_path)
        != set()
    )


def test_yearly_summary_sums_latest_accepted_report_per_territory(spark):
    reports = [
        ("north/1/a", "north", 1, 900, 900, 900, True),
        ("north/1/b", "north", 1, 10, 6, 4, True),
        ("north/1/c", "north", 1, 800, 800, 800, False),
        ("south/1/a", "south", 1, 5, 5, 0, True),
        ("south/3/a", "south", 3, 7, 1, 2, True),
    ]
    count_fields = "production long, domestic long, export long"
    schema = f"file_path string, territory string, month int, {count_fields}, accepted boolean"
    rows = create_local_df(spark, reports, schema).selectExpr(
        "*", "2022 AS year", "'Acme' AS brand"
    )
    first_quarter = [
        ("production", 15, None, 7),
        ("domestic", 11, None, 1),
        ("export", 4, None, 2),
    ]
    assert_rows(
        build_yearly_summary(rows),
        [(2022, "Acme", *row, *[None] * 9) for row in first_quarter],
    )


def test_models_missing_from_master_are_stored(runs):
    run = runs["import_report_load"]
    assert (
        set(run.table("models_missing_from_master").model)
        == set(run.frame.query("not known_model").model)
        != set()
    )


def test_master_refresh_with_missing_fields_raises_and_preserves_table(
    spark, runs, data_dir, tmp_path
):
    run = runs["vehicle_master_refresh"]
    run_sql(
        "SELECT entry_id, {model: master.model} AS master FROM lookups", data_dir
    ).write_parquet(table_path(tmp_path, "lookups"))
    with pytest.raises(ValueError, match="missing: category, importer"):
        vehicle_master_refresh(spark, str(tmp_path), str(run.out))
    assert len(run.table("vehicle_master")) == len(run.frame)


def test_order_model_beats_last_value_baseline(runs, defined):
    run = runs["stock_order_lag_model"]
    keys = ["territory", "item", "entry_date"]
    daily = (
        defined("stock_ledger_load")
        .query("kind == 'order'")
        .dropna()
        .groupby(keys)
        .quantity.sum()
        .rename("demand")
    )
    lags = {
        f"window_{6 - lag}": daily.groupby(keys[:2]).shift(lag) for lag in range(1, 6)
    }
    assert_same_rows(
        run.frame,
        daily.to_frame().assign(**lags).dropna().reset_index(),
        [*keys, *lags, "demand"],
    )
    test = run.frame.query("split == 'test'")
    assert 0.15 < len(test) / len(run.frame) < 0.25
    assert mae(test.demand, test.predicted) < mae(test.demand, test.window_5)
    assert set(run.table("stock_order_errors").split) == {"train", "test"}
