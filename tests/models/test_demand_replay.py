"""Tests for the backtest outcome counts used to calibrate the demand forecaster."""

import datetime as dt
import re

import pytest

from tablewright.models.demand_forecaster import DemandForecaster, fit_traffic
from tablewright.runtime import create_local_df
from tests.support import assert_rows, get_final_plan

ORIGIN = dt.date(2022, 1, 1)


@pytest.mark.parametrize("freq, horizon", [("D", 45), ("M", 6)])
def test_counts_outcomes_without_joining_backtest_periods_to_history(
    spark, freq, horizon
):
    sales = [
        (f"i{n}", dt.date(2021, month, 1), n * month % 5 - 1)
        for n in range(1, 5)
        for month in range(n, 13, n)
    ]
    history_df = create_local_df(
        spark, sales, "item_id string, period_start date, demand bigint"
    )
    holidays_df = create_local_df(spark, [], "holiday_date date, name string")
    model = DemandForecaster(
        freq, ORIGIN, fit_traffic(history_df, holidays_df, ORIGIN), {}
    )
    periods_df = model.expectations(history_df, holidays_df, horizon, replay=True)
    outcomes_df = periods_df.join(
        history_df, ["item_id", "period_start"], "left"
    ).fillna(0, ["demand"])
    counts_df = model.outcome_counts(history_df, holidays_df, horizon)
    assert_rows(
        counts_df,
        map(tuple, outcomes_df.groupBy("band", "lead", "demand").count().collect()),
    )
    assert not re.search(
        r"Join\S* \[item_id#\d+, (period_start|step)", get_final_plan(counts_df)
    )
