"""Tests that the demand forecast avoids unnecessary shuffling."""

import datetime as dt
import re

from tablewright.plans.demand import forecasts
from tablewright.plans.demand.series import build_demand_series
from tablewright.runtime import create_local_df
from tests.support import assert_rows, get_final_plan


def test_aggregates_months_once_and_joins_actuals_only_for_past_periods(
    spark, monkeypatch
):
    orders = [
        ("a", dt.datetime(year, month, 5), 2)
        for year in (2021, 2022)
        for month in (2, 6, 11)
    ]
    series = build_demand_series(
        create_local_df(
            spark, orders, "prod_cd string, reg_dt timestamp_ntz, prod_qty int"
        )
    )
    assert "Exchange" not in get_final_plan(series["M"])

    holidays = create_local_df(spark, [], "holiday_date date, name string")
    monkeypatch.setattr(forecasts, "_load", lambda *_: (series, holidays))
    monthly_forecast = forecasts.demand_forecast(spark, "unused").filter("freq = 'M'")
    assert re.search(r"period_start#\d+ < 2022-07-01", get_final_plan(monthly_forecast))
    assert_rows(
        monthly_forecast.groupBy("actual").count(), [(2, 2), (0, 4), (None, 42)]
    )
