WITH objects AS (
    SELECT *, replace(json(if(json_valid(data), data, NULL)), '$', '_')::JSON AS doc FROM greenhouse_feed
),
usable AS (
    SELECT *, try_strptime(doc ->> 'event_date_min', '%Y-%m-%d %H:%M:%S') AS minute,
           map_from_entries([
               (key, (doc -> key)::DOUBLE) FOR key IN list_distinct(json_keys(doc))
               IF json_type(doc -> key) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(try_cast(doc -> key AS DOUBLE))
           ]) AS numbers
    FROM objects
    WHERE regexp_full_match(doc ->> 'event_date_min', '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
)
SELECT controller_id, minute AS event_date_min, gsm_key,
       numbers['day_night'] AS day_night,
       numbers['sensor_inner_temperature1_1'] AS sensor_inner_temperature1_1,
       numbers['sensor_inner_hum1_1'] AS sensor_inner_hum1_1,
       numbers['sensor_plantation_temperature_1_1'] AS sensor_plantation_temperature_1_1,
       numbers['sensor_plantation_hum_1_1'] AS sensor_plantation_hum_1_1,
       numbers['sensor_inner_co2_1'] AS sensor_inner_co2_1,
       numbers['sensor_inner_temperature1_2'] AS sensor_inner_temperature1_2,
       numbers['sensor_inner_hum1_2'] AS sensor_inner_hum1_2,
       numbers['sensor_plantation_temperature_1_2'] AS sensor_plantation_temperature_1_2,
       numbers['sensor_plantation_hum_1_2'] AS sensor_plantation_hum_1_2,
       numbers['sensor_inner_co2_2'] AS sensor_inner_co2_2,
       numbers['sensor_outer_temperature_1'] AS sensor_outer_temperature_1,
       numbers['sensor_outer_light_1'] AS sensor_outer_light_1,
       numbers['sensor_wind_speed_1'] AS sensor_wind_speed_1,
       numbers['sensor_rain_1'] AS sensor_rain_1,
       numbers['sensor_soil_ec_1'] AS sensor_soil_ec_1,
       numbers['sensor_soil_ph_1'] AS sensor_soil_ph_1,
       numbers['top_window_1'] AS top_window_1,
       numbers['top_window_1_run_status'] AS top_window_1_run_status,
       numbers['top_window_1_auto_manual_mode'] AS top_window_1_auto_manual_mode,
       numbers['top_window_2'] AS top_window_2,
       numbers['top_window_2_run_status'] AS top_window_2_run_status,
       numbers['top_window_2_auto_manual_mode'] AS top_window_2_auto_manual_mode,
       numbers['side_window_1'] AS side_window_1,
       numbers['side_window_1_run_status'] AS side_window_1_run_status,
       numbers['side_window_1_auto_manual_mode'] AS side_window_1_auto_manual_mode
FROM usable WHERE minute IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY controller_id, minute ORDER BY message_id DESC) = 1
