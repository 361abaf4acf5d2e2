"""Quantile forecasts for many items with intermittent demand.

The history is sparse, with columns `item_id`, `period_start` and `demand`; a missing period means zero demand.
An item's expected demand is its sales rate times the expected store traffic, which is modelled by a regression on
weekday, month and holiday features. The quantiles are empirical and assume no distribution: they come from a
rolling-origin backtest that pools outcomes with similar expected demand and lead time.
"""

import datetime as dt
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_sub,
    datediff,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    length,
    lit,
    log1p,
    log2,
    when,
    zeroifnull,
)

from tablewright.functions.dates import (
    add_periods,
    calendar_features,
    period_index,
    period_range,
)
from tablewright.functions.logic import flag
from tablewright.functions.numbers import clip_lower
from tablewright.models.baselines import QUANTILES
from tablewright.models.encoding import one_hot
from tablewright.models.linear import LinearModel, fit_ridge
from tablewright.operators.calendars import flag_holidays, resample
from tablewright.operators.joins import join_group_columns
from tablewright.operators.quantiles import quantiles_from_counts
from tablewright.runtime import (
    repartition_for_fan_out,
    run_concurrently,
    create_local_df,
    materialize,
    materialize_table,
)
from tablewright.sources.sinks import write_table

HALF_LIFE_DAYS = 365
# Number of periods between backtest origins, by frequency.
ORIGIN_STRIDES = {"D": 30, "M": 1}
# Expected demand is bucketed into log-scale bands, four per doubling, from about 1e-3 to 1e12 units. Lead time
# buckets double in width: bucket 0 is the first period, bucket 1 the next two, and so on.
BANDS = range(-40, 161)
BANDS_PER_DOUBLING = 4
MIN_OUTCOMES = 40

_SCHEMA = (
    "freq string, origin date, cells array<array<int>>, quantiles array<array<double>>"
)

# (demand band, lead time bucket)
Cell = tuple[int, int]


def _build_traffic_features(
    days: DataFrame, holidays: DataFrame, origin: dt.date
) -> tuple[DataFrame, list[str]]:
    """Add calendar features for each `day` and return the DataFrame with the feature names.

    The growth trend covers the three years before the origin and is constant outside that range.
    """
    growth = least(greatest(datediff("day", lit(origin)) / 365, lit(-3.0)), lit(0.0))
    features = one_hot({"weekday": range(7), "month": range(1, 13)})
    features |= {"holiday": flag(F.col("is_holiday")), "growth": growth}
    days = flag_holidays(days, "day", holidays).withColumns(
        calendar_features("day", ["weekday", "month"])
    )
    return days.withColumns(features), list(features)


def _build_date_spine(
    history: DataFrame, origin: dt.date, last_day: Column
) -> DataFrame:
    """Return one row per `day` from the first sale through `last_day`, including days missing from the history."""
    first_day = coalesce(
        F.min(when(F.col("demand") != 0, F.col("period_start"))),
        date_sub(lit(origin), 1),
    )
    return history.agg(explode(period_range(first_day, last_day)).alias("day"))


def fit_traffic(
    daily_history: DataFrame, holidays: DataFrame, origin: dt.date
) -> LinearModel:
    """Regress the log of total daily demand on calendar features. Missing days count as zero demand."""
    totals = resample(
        daily_history, [], "period_start", "D", "day", sold=F.sum("demand")
    )
    days = _build_date_spine(daily_history, origin, date_sub(lit(origin), 1)).join(
        totals, "day", "left"
    )
    traffic = log1p(clip_lower(zeroifnull("sold"), 0))
    days, feature_cols = _build_traffic_features(
        days.withColumn("traffic", traffic), holidays, origin
    )
    return fit_ridge(days, feature_cols, ["traffic"], penalty=0.01)


def _cell_distance(cell: Cell, other: Cell) -> tuple:
    """Return a sort key that orders cells by band distance, then by lead time distance."""
    return abs(cell[0] - other[0]), abs(cell[1] - other[1]), other


def _scale_factor(cell: Cell, other: Cell) -> float:
    return 2 ** ((cell[0] - other[0]) / BANDS_PER_DOUBLING)


def _with_rates(sales_totals: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute the sales `rate`: units `sold` per unit of traffic before step `start`."""
    joined = join_group_columns(
        sales_totals, calendar.selectExpr("step AS start", "seen"), ["start"]
    )
    return joined.selectExpr(
        "item_id", "start", "last", "try_divide(sold, seen) AS rate"
    )


def _explode_forecast_steps(rates: DataFrame) -> DataFrame:
    return rates.selectExpr("*", "explode(sequence(start, last)) AS step")


def _with_cells(forecast_steps: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the expected demand `band` and the `lead` time bucket, measured from `start`, for each `step`."""
    band = F.round(log2(F.col("rate") * F.col("traffic")) * BANDS_PER_DOUBLING)
    band = least(greatest(band, lit(BANDS[0])), lit(BANDS[-1])).cast("int")
    lead = length(F.bin(F.col("step") - F.col("start") + 1)) - 1
    return join_group_columns(forecast_steps, calendar, ["step"]).withColumns(
        {"band": band, "lead": lead}
    )


@dataclass(frozen=True)
class DemandForecaster:
    """Forecasts demand from `origin` onward using a traffic model and quantiles per band and lead time bucket."""

    freq: str
    origin: dt.date
    traffic: LinearModel
    quantiles: Mapping[Cell, Sequence[float]]

    def _step(self) -> Column:
        """Return the period index, with the origin at 0."""
        return period_index("period_start", lit(self.origin), self.freq)

    def _faded_sum(self, col: str) -> Column:
        return F.sum(
            F.col(col)
            * F.pow(0.5, datediff(lit(self.origin), "period_start") / HALF_LIFE_DAYS)
        )

    def _calendar(
        self, history: DataFrame, holidays: DataFrame, horizon: int
    ) -> DataFrame:
        """Return each period up to the horizon with its `step`, expected `traffic` and decayed prior traffic (`seen`)."""
        last_day = date_sub(add_periods(lit(self.origin), horizon, self.freq), 1)
        days, _ = _build_traffic_features(
            _build_date_spine(history, self.origin, last_day), holidays, self.origin
        )
        periods = resample(
            days,
            [],
            "day",
            self.freq,
            traffic=F.sum(exp(self.traffic.prediction("traffic"))),
        )
        prior_traffic = self._faded_sum("traffic").over(
            Window.orderBy("period_start").rowsBetween(Window.unboundedPreceding, -1)
        )
        return materialize_table(
            periods.withColumns({"step": self._step(), "seen": prior_traffic})
        )

    def _sold_before_origin(self, history: DataFrame, horizon: int) -> DataFrame:
        """Return each item's decayed sales (`sold`) before step `start`, and the `last` step to forecast."""
        totals = history.groupBy("item_id").agg(self._faded_sum("demand").alias("sold"))
        return repartition_for_fan_out(totals).selectExpr(
            "*", f"stack(1, 0, {horizon - 1}) AS (start, last)"
        )

    def _sold_before_earlier_origins(
        self, history: DataFrame, horizon: int
    ) -> DataFrame:
        """Compute `_sold_before_origin` for every backtest origin after the item's first sale."""
        stride = ORIGIN_STRIDES[self.freq]
        item_window = Window.partitionBy("item_id").orderBy("first")
        first_origin = ((floor(self._step() / stride) + 1) * stride).alias("first")
        totals = (
            history.filter("demand != 0")
            .groupBy("item_id", first_origin)
            .agg(self._faded_sum("demand").alias("sold"))
        )
        totals = totals.withColumns(
            {
                "sold": F.sum("sold").over(item_window),
                "next": F.lead("first", 1, 0).over(item_window),
            }
        )
        origins = repartition_for_fan_out(
            totals.filter("first < 0"), "item_id"
        ).selectExpr(
            "item_id",
            "sold",
            f"explode(sequence(first, next - {stride}, {stride})) AS start",
        )
        return origins.selectExpr("*", f"least(start + {horizon}, 0) - 1 AS last")

    def expectations(
        self,
        history: DataFrame,
        holidays: DataFrame,
        horizon: int,
        replay: bool = False,
    ) -> DataFrame:
        """Return each known item's expected demand `band` and `lead` bucket for `horizon` periods from the origin.

        If `replay` is true, return them for past periods instead, as forecast from every backtest origin.
        """
        calendar = self._calendar(history, holidays, horizon)
        totals = (
            self._sold_before_earlier_origins if replay else self._sold_before_origin
        )(history, horizon)
        forecast_steps = _with_cells(
            _explode_forecast_steps(_with_rates(totals, calendar)), calendar
        )
        return forecast_steps.select("item_id", "period_start", "band", "lead")

    def outcome_counts(
        self, history: DataFrame, holidays: DataFrame, horizon: int
    ) -> DataFrame:
        """Count backtest outcomes (`n`) by `band`, `lead` and actual `demand`.

        Every backtest period is first counted as zero demand within its partition, so the exploded rows are never
        shuffled. The few periods with sales then add correction rows that move their count to the actual demand.
        """
        calendar = self._calendar(history, holidays, horizon)
        rates = _with_rates(
            self._sold_before_earlier_origins(history, horizon), calendar
        )
        sales = (
            history.filter("demand != 0")
            .join(calendar, "period_start")
            .select("item_id", "step", "demand")
        )
        matched_sales = rates.join(sales, "item_id").filter(
            "step BETWEEN start AND last"
        )
        corrections = (
            "inline(array(struct(demand, 1L AS n), struct(0 AS demand, -1L AS n)))"
        )
        zero_counts = _explode_forecast_steps(rates).selectExpr(
            "rate", "start", "step", "0 AS demand", "1L AS n"
        )
        outcomes = _with_cells(
            zero_counts.union(
                matched_sales.selectExpr("rate", "start", "step", corrections)
            ),
            calendar,
        )
        return (
            outcomes.groupBy("band", "lead", "demand")
            .agg(F.sum("n").alias("n"))
            .filter("n > 0")
        )

    def forecast(
        self, history: DataFrame, holidays: DataFrame, horizon: int
    ) -> DataFrame:
        """Forecast `p10`, `p50` and `p90` for every item in the history, for `horizon` periods from the origin."""
        rows = [
            (*cell, *self._quantiles_at(cell))
            for cell in product(BANDS, range(horizon.bit_length()))
        ]
        lookup = create_local_df(
            history.sparkSession,
            rows,
            "band int, lead int, p10 double, p50 double, p90 double",
        )
        return join_group_columns(
            self.expectations(history, holidays, horizon), lookup, ["band", "lead"]
        ).drop("band", "lead")

    def _quantiles_at(self, cell: Cell) -> list[float]:
        """Return the nearest calibrated cell's quantiles scaled to `cell`, or the expected demand if there is none."""
        calibrated = self.quantiles or {(0, 0): [1.0] * len(QUANTILES)}
        nearest = min(calibrated, key=lambda other: _cell_distance(cell, other))
        return [
            max(value, 0) * _scale_factor(cell, nearest)
            for value in calibrated[nearest]
        ]

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the traffic model and the quantiles under `path`."""
        row = (
            self.freq,
            self.origin,
            list(self.quantiles),
            list(self.quantiles.values()),
        )
        run_concurrently(
            spark,
            lambda: self.traffic.save(spark, f"{path}/traffic"),
            lambda: write_table(
                create_local_df(spark, [row], _SCHEMA), f"{path}/quantiles"
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DemandForecaster":
        """Load a forecaster written by `save`."""
        freq, origin, cells, quantiles = (
            spark.read.schema(_SCHEMA).parquet(f"{path}/quantiles").first()
        )
        return cls(
            freq,
            origin,
            LinearModel.load(spark, f"{path}/traffic"),
            dict(zip(map(tuple, cells), quantiles)),
        )


def _pool_sparse_cells(cell_counts: Mapping[Cell, int]) -> Iterator[tuple]:
    """Yield (cell, band, lead, scale factor) for each cell's nearest cells until they total `MIN_OUTCOMES` outcomes."""
    for cell in cell_counts:
        pooled_count = 0
        for other in sorted(cell_counts, key=lambda other: _cell_distance(cell, other)):
            yield list(cell), *other, _scale_factor(cell, other)
            pooled_count += cell_counts[other]
            if pooled_count >= MIN_OUTCOMES:
                break


def fit_demand_forecaster(
    history: DataFrame,
    holidays: DataFrame,
    traffic: LinearModel,
    freq: str,
    origin: dt.date,
    horizon: int,
) -> DemandForecaster:
    """Calibrate the quantiles up to `horizon` on a daily (`D`) or monthly (`M`) history that ends before `origin`."""
    counts = materialize(
        DemandForecaster(freq, origin, traffic, {}).outcome_counts(
            history, holidays, horizon
        )
    )
    cell_counts = {
        (band, lead): n
        for band, lead, n in counts.groupBy("band", "lead").sum("n").collect()
    }
    pools = create_local_df(
        history.sparkSession,
        _pool_sparse_cells(cell_counts),
        "cell array<int>, band int, lead int, scale double",
    )
    pooled = join_group_columns(counts, pools, ["band", "lead"]).groupBy(
        "cell", expr("demand * scale AS demand")
    )
    cell_quantiles = quantiles_from_counts(
        materialize(pooled.agg(F.sum("n").alias("n"))), "demand", QUANTILES, ["cell"]
    ).collect()
    return DemandForecaster(
        freq,
        origin,
        traffic,
        {tuple(cell): quantiles for cell, *quantiles in cell_quantiles},
    )
