"""Building heating jobs that derive warm-up episodes, temperature forecasts and operating times from raw sensor exports."""

from tablewright.plans.buildings import curves, floors, idle, warmups

JOBS = (
    floors.hvac_floor_readings,
    floors.hvac_utilization,
    floors.hvac_sensor_correlations,
    warmups.heating_episodes,
    warmups.heating_horizon_pairs,
    warmups.warmup_validation_set,
    warmups.heating_time_model,
    warmups.heating_pair_model,
    curves.hvac_sequence_samples,
    curves.hvac_day_ahead_forecast,
    curves.heating_time_to_target,
    curves.heating_time_from_forecast,
    idle.idle_temperature_gap,
    idle.idle_temperature_model,
)
