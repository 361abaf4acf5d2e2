"""Product demand: daily and monthly series from order lines, their forecasts, and monthly roll-ups."""

from tablewright.plans.demand import forecasts, series

JOBS = (
    series.demand_series_export,
    forecasts.demand_forecast,
    forecasts.demand_forecast_accuracy,
    forecasts.roll_up_forecast_export,
)
