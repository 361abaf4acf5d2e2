"""Tests for the price and demand jobs against the sample tables."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from tablewright.models.baselines import series_accuracy
from tablewright.plans import demand, prices
from tablewright.plans.demand.forecasts import (
    demand_forecast,
    roll_up_forecast_export,
    compute_sparse_naive_errors,
)
from tablewright.plans.demand.series import demand_series_export
from tablewright.plans.prices.dashboard import price_forecast_dashboard
from tablewright.plans.prices.forecasts import price_global_forecast
from tablewright.plans.prices.series import export_forecast_input
from tablewright.runtime import create_local_df
from tablewright.sources.sinks import write_csv
from tablewright.sources.tables import read_table, table_path
from tests.support import (
    Run,
    ConcurrentJobRunner,
    assert_matches_definition,
    assert_rows,
    get_sql_defined_job_names,
    pinball_loss,
    run_sql,
    write_tables,
)

JOBS = prices.JOBS + demand.JOBS


@pytest.mark.parametrize("name", get_sql_defined_job_names(JOBS))
def test_result_matches_sql_definition(runs, data_dir, name):
    assert_matches_definition(runs[name].result, name, data_dir)


def test_csv_deliveries_produce_export_named_by_date_range(spark, data_dir, tmp_path):
    deliveries = read_table(spark, data_dir, "market_prices")
    write_csv(deliveries, f"{tmp_path}/deliveries")
    run = Run(
        export_forecast_input(spark, f"{tmp_path}/deliveries", str(tmp_path)), tmp_path
    )
    assert_matches_definition(run.result, "price_forecast_input", data_dir)
    train_dates = run.frame.query("split == 'train'").trade_date
    export = run.csv(f"forecast_input/prices_{train_dates.min()}_{train_dates.max()}")
    assert list(export) == ["item_id", "timestamp", "demand"] and len(export) == len(
        train_dates
    )
    assert (
        len(run.table("quarantine/market_prices"))
        == deliveries.where("trade_date IS NULL OR grade IS NULL").count()
    )


def test_rerun_overwrites_dashboard_forecast(spark, runs, data_dir):
    first_run = runs["price_forecast_dashboard"]
    rerun = price_forecast_dashboard(spark, data_dir, str(first_run.out), horizon=5)
    assert (
        rerun.where("tag = 'real'").count()
        == first_run.result.where("tag = 'real'").count()
    )
    assert (
        rerun.where("tag = 'forecast'").count()
        == first_run.result.where("tag = 'forecast'").count() / 100
    )


def test_global_price_forecast_beats_baseline(runs, defined):
    run = runs["price_global_forecast"]
    join_keys = ["board_id", "grade", "forecast_date", "horizon"]
    baseline = defined("price_baseline_forecast").merge(
        run.frame[[*join_keys, "actual"]], how="outer"
    )
    assert len(baseline) == len(run.frame) == len(run.csv("price_global"))
    assert run.frame.eval("p10 <= p50 <= p90").all()
    assert pinball_loss(run.frame) < pinball_loss(baseline)


@pytest.mark.parametrize(
    ("freq", "name", "horizon"), [("D", "daily", 30), ("M", "monthly", 48)]
)
def test_demand_forecast_beats_zero_baseline(runs, defined, freq, name, horizon):
    run = runs["demand_forecast"]
    series = defined("demand_series_export").query("freq == @freq")
    forecast = run.frame.query("freq == @freq")
    assert (
        len(forecast)
        == series[series.is_train].item_id.nunique() * horizon
        == len(run.csv(f"demand_forecast/{name}"))
    )
    assert forecast.actual.sum() == forecast.merge(series).demand.sum()
    assert forecast.eval("0 <= p10 <= p50 <= p90").all()
    assert pinball_loss(forecast) < pinball_loss(forecast.assign(p10=0, p50=0, p90=0))


def _compute_metrics(actuals, forecasts, naive_error) -> list:
    """Return WAPE, RMSE, MASE and MAPE, with None for any metric whose denominator is zero or missing."""
    actuals, errors = np.abs(actuals), np.abs(np.subtract(actuals, forecasts))
    relative_errors = errors[actuals > 0] / actuals[actuals > 0]
    return [
        errors.sum() / actuals.sum() if actuals.any() else None,
        np.sqrt(np.mean(errors**2)),
        errors.mean() / naive_error if naive_error else None,
        relative_errors.mean() if len(relative_errors) else None,
    ]


def test_price_accuracy_matches_metrics_recomputed_from_both_forecasts(runs, defined):
    daily_prices = defined("price_forecast_input").sort_values("trade_date")
    rows = runs["price_forecast_accuracy"].result.collect()
    history = (
        daily_prices.query("split == 'train'").groupby(["board_id", "grade"]).demand
    )
    observed = daily_prices.query("split == 'test' and not imputed").rename(
        columns={"trade_date": "forecast_date"}
    )
    for model, job in {
        "learned": "price_global_forecast",
        "baseline": "price_baseline_forecast",
    }.items():
        scored, metrics = observed.merge(runs[job].frame), {
            row[1:3]: row for row in rows if row.model == model
        }
        pooled = metrics.pop((None, None))
        assert len(metrics) == scored.groupby(["board_id", "grade"]).ngroups
        for series_key, group in scored.groupby(["board_id", "grade"]):
            naive_mae = history.get_group(series_key).diff().abs().mean()
            assert_rows(
                [metrics[series_key][3:10]],
                [
                    (
                        len(group),
                        list(group.demand),
                        list(group.p50),
                        *_compute_metrics(group.demand, group.p50, naive_mae),
                    )
                ],
            )
        wape, rmse, _, mape = _compute_metrics(scored.demand, scored.p50, None)
        mase = np.mean([row.mase for row in metrics.values()])
        assert_rows([pooled[3:10]], [(len(scored), None, None, wape, rmse, mase, mape)])
    assert [row.model for row in rows if row.board_id is None and row.rank == 1] == [
        "learned"
    ]
    assert len(runs["price_forecast_accuracy"].csv("price_accuracy")) == len(rows)


def test_demand_accuracy_matches_metrics_recomputed_with_zero_filled_history(
    runs, defined
):
    run = runs["demand_forecast_accuracy"]
    keys = ["freq", "item_id"]
    scored = (
        runs["demand_forecast"].frame.dropna().sort_values("period_start").groupby(keys)
    )
    history = defined("demand_series_export").query("is_train").groupby(keys)
    rows = run.result.collect()
    assert (
        len(rows) == scored.ngroups and len(run.table("demand_accuracy_overall")) == 2
    )
    for row in rows:
        group = scored.get_group(row[:2])
        sales = history.get_group(row[:2]).set_index("period_start").demand
        periods = pd.date_range(
            sales.index.min(), "2021-12-31", freq={"D": "D", "M": "MS"}[row.freq]
        ).date
        naive_mae = (
            sales.reindex(periods, fill_value=0).diff().abs().mean()
            if len(periods) > 1
            else None
        )
        expected = (
            list(group.actual),
            list(group.p50),
            naive_mae,
            *_compute_metrics(group.actual, group.p50, naive_mae),
        )
        assert_rows([row[2:]], [expected])


def test_demand_accuracy_matches_hand_computed_values(spark):
    months = [dt.date(2021, month, 1) for month in range(1, 10)]
    schema = "item_id string, period_start date, demand long"
    # The zero-filled history is 4, 0, 0, 2, -1, 0; its five absolute first differences sum to 10.
    history = create_local_df(
        spark, [("a", months[0], 4), ("a", months[3], 2), ("a", months[4], -1)], schema
    )
    scored = create_local_df(
        spark,
        zip("aaa", months[6:], [0, 4, -2], [1, 2, 0]),
        f"{schema}, forecast double",
    )
    naive_errors = compute_sparse_naive_errors(history, "M", months[6]).drop("freq")
    expected = ("a", 3, [0, 4, -2], [1, 2, 0], 2, 5 / 6, 3**0.5, 5 / 6, 0.75)
    assert_rows(
        series_accuracy(scored, naive_errors, ["item_id"], "period_start"), [expected]
    )


def test_holdout_rows_do_not_leak_into_forecasts(spark, runs, data_dir, tmp_path):
    inflated_price = "price_total * if(trade_date > '2022-09-01', 9, 1)"
    table_queries = {
        "lookups": "SELECT * FROM lookups",
        "market_prices": f"SELECT * REPLACE ({inflated_price} AS price_total) FROM market_prices",
        "shop_orders": "SELECT * FROM shop_orders WHERE reg_dt < '2022-01-01'",
    }
    for name, sql in table_queries.items():
        run_sql(sql, data_dir).write_parquet(table_path(tmp_path, name))
    reruns = ConcurrentJobRunner(
        spark, str(tmp_path), tmp_path / "out", [price_global_forecast, demand_forecast]
    )
    for name in ("price_global_forecast", "demand_forecast"):
        assert_rows(
            reruns[name].result.drop("actual"),
            runs[name].result.drop("actual"),
            tolerance=1e-6,
        )


def test_order_exports_are_unioned_by_column_name(spark, tmp_path):
    noon = dt.datetime(2021, 12, 31, 12)
    write_tables(
        tmp_path,
        shop_orders=[{"ord_no": 1, "prod_cd": "A", "prod_qty": 2, "reg_dt": noon}],
    )
    new_orders = [(noon, 3, "A"), (noon + dt.timedelta(1), None, "A")]
    create_local_df(
        spark, new_orders, "reg_dt timestamp_ntz, prod_qty int, prod_cd string"
    ).write.parquet(table_path(tmp_path, "shop_orders_2"))
    run = Run(
        demand_series_export(spark, str(tmp_path), f"{tmp_path}/out"), tmp_path / "out"
    )
    assert_rows(
        run.csv("demand/daily").values,
        [("A", "2021-12-31", "5"), ("A", "2022-01-01", "0")],
    )
    assert_rows(run.csv("demand/monthly_train").values, [("A", "2021-12-01", "5")])


def test_forecast_export_is_cleaned_and_rolled_up_by_month_and_year(spark, tmp_path):
    write_tables(
        tmp_path,
        shop_orders=[
            {
                "ord_no": 1,
                "prod_cd": code,
                "prod_qty": 4,
                "reg_dt": dt.datetime(2022, 1, 9),
            }
            for code in ("AB", "ab")
        ],
    )
    (tmp_path / "export").mkdir()
    parts = [
        "ab,2022-01-01T00:00:00Z,-1,1,3\nab,2023-01-01T00:00:00Z,-3,-2,-1\n",
        "Ab,2022-01-31T00:00:00Z,1,2,4\n",
    ]
    for index, rows in enumerate(parts):
        (tmp_path / f"export/{index}.csv").write_text(
            "item_id,date,p10,p50,p90\n" + rows
        )
    expected = [
        ("AB", dt.date(2022, 1, 1), 1, 3, 7, 8, False),
        ("AB", dt.date(2023, 1, 1), 0, 0, 0, 0, True),
    ]
    assert_rows(
        roll_up_forecast_export(spark, f"{tmp_path}/export", str(tmp_path)), expected
    )
