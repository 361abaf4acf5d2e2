"""A pooled quantile forecaster for many gap-free daily series, such as prices.

Each series is normalised by its own level so that all series can share two components. A calendar regression
estimates the weekday, holiday, yearly and trend effects. A backtest using every past day as a forecast origin then
estimates, per lead time, the persistence of a series' recent deviation from that regression and the error quantiles.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    cos,
    count,
    datediff,
    expr,
    least,
    percentile_approx,
    pi,
    sin,
    sort_array,
    stddev_pop,
    tanh,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from tablewright.functions.logic import flag, alias_columns
from tablewright.models.baselines import QUANTILES, with_horizons
from tablewright.models.linear import LinearModel, fit_ridge
from tablewright.operators.calendars import flag_holidays
from tablewright.operators.joins import join_group_columns
from tablewright.operators.reshape import unpivot_by_entity
from tablewright.runtime import run_concurrently, create_local_df, materialize
from tablewright.sources.sinks import write_table

RECENT_DAYS = 7
DAYS_PER_YEAR = 365.25
YEARLY_PENALTY = 0.02

_LEAD_TIME_SCHEMA = "days int, persistence double, errors array<double>"


class Lead(NamedTuple):
    """The fraction of the recent deviation that persists, and the error quantiles, for lead times starting at `days`."""

    days: int
    persistence: float
    errors: Sequence[float]


def _weekly_terms(date_col: str) -> dict[str, Column]:
    weekdays = {f"_weekday_{day}": flag(weekday(date_col) == day) for day in range(7)}
    return weekdays | {"_holiday": flag(col("is_holiday"))}


def _yearly_terms(date_col: str) -> dict[str, Column]:
    angle = unix_date(col(date_col)) * (2 / DAYS_PER_YEAR) * pi()
    fourier_terms = {
        f"_{trig_fn.__name__}_{n}": trig_fn(n * angle)
        for n in (1, 2)
        for trig_fn in (sin, cos)
    }
    # Damp the trend after the end of the series to keep long-horizon forecasts bounded.
    years = datediff(date_col, "_last") / DAYS_PER_YEAR
    return fourier_terms | {"_trend": least(years, tanh(years))}


def _with_calendar_terms(
    df: DataFrame, date_col: str, holidays: DataFrame
) -> DataFrame:
    return flag_holidays(df, date_col, holidays).withColumns(
        _weekly_terms(date_col) | _yearly_terms(date_col)
    )


def normalize_history(
    history: DataFrame, keys: Sequence[str], date_col: str, holidays: DataFrame
) -> DataFrame:
    """Centre and scale each series longer than a week, and add the calendar features for fitting and forecasting.

    Constant series get a null `_level`, since they would dilute the shared effects. They are forecast as constants.
    """
    series_window = Window.partitionBy(*keys)
    df = history.filter("demand IS NOT NULL").select(
        *keys,
        col(date_col).alias("_date"),
        "demand",
        count("*").over(series_window).alias("_days"),
        F.max(date_col).over(series_window).alias("_last"),
        avg("demand").over(series_window).alias("_mean"),
        when(
            stddev_pop("demand").over(series_window) > 0,
            avg(F.abs("demand")).over(series_window),
        ).alias("_level"),
    )
    normalized_demand = (col("demand") - col("_mean")) / col("_level")
    df = df.filter(col("_days") > RECENT_DAYS).withColumn(
        "_relative", normalized_demand
    )
    return materialize(_with_calendar_terms(df, "_date", holidays))


def _with_deviations(
    df: DataFrame, keys: Sequence[str], calendar: LinearModel
) -> DataFrame:
    """Add the residual of the calendar regression (`_deviation`) and its window statistics.

    `_usual` is the running mean of the residual, and `_recent` is its trailing one-week median minus `_usual`.
    """
    series_window = Window.partitionBy(*keys).orderBy("_date")
    trailing_week = sort_array(
        collect_list("_deviation").over(series_window.rowsBetween(1 - RECENT_DAYS, 0))
    )
    df = df.withColumn(
        "_deviation", col("_relative") - calendar.prediction("_relative")
    )
    df = df.withColumns(
        {"_usual": avg("_deviation").over(series_window), "_week": trailing_week}
    )
    return df.withColumn("_recent", expr("get(_week, int(size(_week) / 2)) - _usual"))


@dataclass(frozen=True)
class PooledForecaster:
    """A calendar regression and the fitted parameters for each lead time."""

    calendar: LinearModel
    leads: Sequence[Lead]

    def forecast(
        self, df: DataFrame, keys: Sequence[str], holidays: DataFrame, horizon: int
    ) -> DataFrame:
        """Forecast `p10`, `p50` and `p90` for each series from `normalize_history`, up to `horizon` days past its end."""
        latest = _with_deviations(df, keys, self.calendar).filter("_date = _last")
        latest = latest.select(*keys, "_last", "_mean", "_level", "_usual", "_recent")
        future = _with_calendar_terms(
            with_horizons(latest, "_last", horizon), "forecast_date", holidays
        )
        steps = range(1, horizon + 1) if self.leads else ()
        leads = [
            max(lead for lead in self.leads if lead.days <= step)._replace(days=step)
            for step in steps
        ]
        leads = create_local_df(
            df.sparkSession, leads, _LEAD_TIME_SCHEMA
        ).withColumnRenamed("days", "horizon")
        expected = (
            self.calendar.prediction("_relative")
            + col("_usual")
            + col("persistence") * col("_recent")
        )
        quantiles = [
            (
                col("_mean")
                + zeroifnull(col("_level") * (expected + col("errors")[idx]))
            ).alias(name)
            for idx, name in enumerate(QUANTILES)
        ]
        return join_group_columns(future, leads, ["horizon"], "left").select(
            *keys, "forecast_date", "horizon", *quantiles
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the calendar regression and the lead time parameters under `path`."""
        run_concurrently(
            spark,
            lambda: self.calendar.save(spark, f"{path}/calendar"),
            lambda: write_table(
                create_local_df(spark, self.leads, _LEAD_TIME_SCHEMA), f"{path}/leads"
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PooledForecaster":
        """Load a forecaster written by `save`."""
        leads = sorted(
            Lead(*row)
            for row in spark.read.schema(_LEAD_TIME_SCHEMA)
            .parquet(f"{path}/leads")
            .collect()
        )
        return cls(LinearModel.load(spark, f"{path}/calendar"), leads)


def lead_days(horizon: int) -> list[int]:
    """Return the lead times at which errors are estimated: the powers of two up to `horizon`."""
    return [1 << exponent for exponent in range(horizon.bit_length())]


def fit_pooled_forecaster(
    df: DataFrame, keys: Sequence[str], horizon: int
) -> PooledForecaster:
    """Fit a forecaster on all series from `normalize_history`, for forecasts up to `horizon` days ahead.

    The yearly and trend terms are regularised more strongly when the history covers less of a year.
    """
    df = df.filter("_level IS NOT NULL")
    yearly_terms = _yearly_terms("_date")
    leads = lead_days(horizon)
    calendar = fit_ridge(
        df,
        [*_weekly_terms("_date"), *yearly_terms],
        ["_relative"],
        1e-3,
        dict.fromkeys(yearly_terms, YEARLY_PENALTY),
    )

    series_window = Window.partitionBy(*keys).orderBy("_date")
    outcomes = {
        f"_after_{days}": F.lead("_deviation", days).over(series_window) - col("_usual")
        for days in leads
    }
    origins = materialize(
        _with_deviations(df, keys, calendar).select("_recent", *alias_columns(outcomes))
    )
    backtest = unpivot_by_entity(
        origins,
        "days",
        {days: {"_later": f"_after_{days}"} for days in leads},
        ["_recent"],
    )
    backtest = backtest.filter("_later IS NOT NULL")
    persistence = expr(
        "least(greatest(try_divide(sum(_recent * _later), sum(_recent * _recent)), 0), 1)"
    )
    persistence_by_lead = backtest.groupBy("days").agg(persistence.alias("persistence"))
    error_quantiles = percentile_approx(
        expr("_later - persistence * _recent"), list(QUANTILES.values()), 1_000
    )
    param_rows = (
        join_group_columns(backtest, persistence_by_lead, ["days"])
        .groupBy("days", "persistence")
        .agg(error_quantiles)
        .collect()
    )
    return PooledForecaster(calendar, sorted(Lead(*row) for row in param_rows))
