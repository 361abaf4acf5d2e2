"""Tests for forecasters on synthetic time series with known weekday and holiday effects."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from tablewright.models.baselines import forecast_quantiles
from tablewright.models.demand_forecaster import (
    DemandForecaster,
    fit_demand_forecaster,
    fit_traffic,
)
from tablewright.models.pooled_forecaster import (
    PooledForecaster,
    fit_pooled_forecaster,
    normalize_history,
)
from tablewright.runtime import create_local_df, materialize
from tests.support import assert_rows

ORIGIN = dt.date(2022, 1, 1)
DAYS = [ORIGIN + dt.timedelta(n) for n in range(-400, 28)]
HOLIDAYS = set(DAYS[::11])
SERIES_SCHEMA = "item_id string, period_start date, demand double"


def _seasonal_factor(day: dt.date) -> float:
    return (1.3 if day.weekday() == 0 else 1.0) * (0.6 if day in HOLIDAYS else 1.0)


@pytest.fixture
def holidays(spark):
    return create_local_df(spark, zip(HOLIDAYS), "holiday_date date")


def test_seasonal_baseline_matches_hand_computed_values(spark):
    months = [dt.date(2022, month, 1) for month in range(1, 9)]
    rows = [("a", *observation) for observation in zip(months, [10, 20, 8, 24, 9])] + [
        ("short", months[0], 1),
        ("short", months[1], 1),
    ]
    forecast_df = forecast_quantiles(
        create_local_df(spark, rows, SERIES_SCHEMA),
        ["item_id"],
        "period_start",
        3,
        period=2,
        freq="M",
    )
    steps = [(1, 24, 1), (2, 9, 1), (3, 24, math.sqrt(2))]
    assert_rows(
        forecast_df,
        [
            ("a", months[4 + h], h, p50 - 1.4 * scale, p50, p50 + 3.4 * scale)
            for h, p50, scale in steps
        ],
    )


def test_pooled_forecaster_shares_calendar_effects_across_series_levels(
    spark, holidays, tmp_path
):
    rng = np.random.default_rng(10)
    levels = {"cheap": 10, "dear": 5_000, "zero": 0}
    rows = [
        (item, day, level * (_seasonal_factor(day) + rng.normal(0, 0.01)))
        for item, level in levels.items()
        for day in DAYS[:400]
    ]
    rows += [("young", day, 5.0) for day in DAYS[393:400]] + [
        ("void", day, None) for day in DAYS[:400]
    ]
    history = normalize_history(
        create_local_df(spark, rows, SERIES_SCHEMA),
        ["item_id"],
        "period_start",
        holidays,
    )
    fit_pooled_forecaster(history, ["item_id"], 28).save(spark, str(tmp_path))
    forecast_rows = (
        PooledForecaster.load(spark, str(tmp_path))
        .forecast(history, ["item_id"], holidays, 28)
        .collect()
    )
    assert len(forecast_rows) == 3 * 28
    for row in forecast_rows:
        assert row.p10 <= row.p50 <= row.p90
        assert row.p50 == pytest.approx(
            levels[row.item_id] * _seasonal_factor(row.forecast_date), rel=0.06
        )


def test_demand_quantiles_achieve_nominal_coverage(spark, holidays, tmp_path):
    rng = np.random.default_rng(11)
    rates = {f"item{n}": rate for n, rate in enumerate(np.geomspace(0.02, 60, 40))}
    sales_pdf = pd.DataFrame(
        [
            (item, day, rng.poisson(rate * _seasonal_factor(day)))
            for item, rate in rates.items()
            for day in DAYS
        ],
        columns=["item_id", "period_start", "demand"],
    )
    history_rows = sales_pdf[
        (sales_pdf.demand > 0) & (sales_pdf.period_start < ORIGIN)
    ].values.tolist() + [("returned", DAYS[0], -1)]
    history = materialize(create_local_df(spark, history_rows, SERIES_SCHEMA))
    traffic = fit_traffic(history, holidays, ORIGIN)
    fit_demand_forecaster(history, holidays, traffic, "D", ORIGIN, 28).save(
        spark, str(tmp_path)
    )
    forecast_pdf = (
        DemandForecaster.load(spark, str(tmp_path))
        .forecast(history, holidays, 28)
        .toPandas()
    )

    assert (
        len(forecast_pdf) == 41 * 28
        and forecast_pdf.eval("0 <= p10 <= p50 <= p90").all()
    )
    high_volume_pdf = forecast_pdf.merge(sales_pdf).query("p50 > 10")
    assert (high_volume_pdf.demand <= high_volume_pdf.p90).mean() == pytest.approx(
        0.9, abs=0.06
    )
    assert (high_volume_pdf.demand < high_volume_pdf.p10).mean() == pytest.approx(
        0.1, abs=0.06
    )
    daily_totals = forecast_pdf.groupby("period_start").p50.sum()
    assert daily_totals[
        daily_totals.index.isin(HOLIDAYS)
    ].mean() / daily_totals.median() == pytest.approx(0.6, abs=0.1)


def test_missing_days_are_treated_as_zero_demand(spark, holidays):
    def is_open(day):
        return day.weekday() != 6 and day not in HOLIDAYS

    def fit_and_forecast(rows):
        history = materialize(create_local_df(spark, rows, SERIES_SCHEMA))
        model = fit_demand_forecaster(
            history, holidays, fit_traffic(history, holidays, ORIGIN), "D", ORIGIN, 28
        )
        return model.forecast(history, holidays, 28)

    sales = [(item, day, 10 * is_open(day)) for item in "abc" for day in DAYS[:400]]
    expected = [
        (item, day, *[10.0 * is_open(day)] * 3) for item in "abc" for day in DAYS[400:]
    ]
    assert_rows(fit_and_forecast(sales), expected)
    assert_rows(fit_and_forecast([row for row in sales if row[2]]), expected)


def test_calibrates_errors_at_long_leads_and_skips_yearly_seasonality_on_short_history(
    spark, holidays
):
    def fit_on_days(days):
        rows = [("a", day, 100 + n / len(days) + n % 2) for n, day in enumerate(days)]
        history = normalize_history(
            create_local_df(spark, rows, SERIES_SCHEMA),
            ["item_id"],
            "period_start",
            holidays,
        )
        return history, fit_pooled_forecaster(history, ["item_id"], 500)

    assert fit_on_days(DAYS[:400])[1].leads[-1].days == 256
    history, model = fit_on_days(DAYS[:30])
    assert all(
        abs(row.p50 - 101) < 3
        for row in model.forecast(history, ["item_id"], holidays, 500).collect()
    )
