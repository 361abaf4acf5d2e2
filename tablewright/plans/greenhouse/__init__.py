"""Greenhouse telemetry: from raw JSON messages to data profiles, device checks and a climate model."""

from tablewright.plans.greenhouse import (
    climate,
    devices,
    messages,
    prediction,
    profiles,
)

JOBS = (
    messages.telemetry_flatten,
    profiles.telemetry_column_profile,
    profiles.telemetry_null_patterns,
    profiles.telemetry_outliers,
    profiles.telemetry_quartiles_approx,
    profiles.telemetry_correlations,
    profiles.telemetry_daily_weather,
    devices.command_status_match,
    devices.actuator_state_profile,
    devices.command_minute_readings,
    devices.command_log_profile,
    devices.device_command_context,
    climate.telemetry_gap_fill,
    climate.telemetry_training_table,
    prediction.telemetry_multi_target_model,
    prediction.score_readings,
    prediction.telemetry_batch_scoring,
    prediction.telemetry_feature_importance,
)
