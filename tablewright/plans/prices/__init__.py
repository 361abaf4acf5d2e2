"""Livestock price jobs that build daily series, forecasts and a dashboard table from overlapping raw deliveries."""

from tablewright.plans.prices import dashboard, forecasts, quality, series

JOBS = (
    series.export_forecast_input,
    series.price_seasonal_decomposition,
    series.price_nearest_imputation,
    quality.price_missing_profile,
    quality.price_missing_dates,
    quality.price_totals_check,
    quality.price_histogram,
    quality.price_grade_statistics,
    quality.price_market_correlations,
    forecasts.price_baseline_forecast,
    forecasts.price_global_forecast,
    forecasts.price_forecast_accuracy,
    forecasts.price_forecaster_selection,
    dashboard.ingest_price_deliveries,
    dashboard.price_forecast_dashboard,
)
