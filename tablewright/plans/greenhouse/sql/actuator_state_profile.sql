-- uses: telemetry_flatten
WITH states AS (
    SELECT gsm_key, day_night, sensor_inner_temperature1_1 AS temperature,
           unnest(['top_window_1', 'top_window_2', 'side_window_1']) AS actuator,
           unnest([top_window_1, top_window_2, side_window_1]) AS place,
           unnest([top_window_1_run_status, top_window_2_run_status, side_window_1_run_status]) AS run_status,
           unnest([top_window_1_auto_manual_mode, top_window_2_auto_manual_mode, side_window_1_auto_manual_mode])
               AS auto_manual_mode
    FROM telemetry_flatten
)
SELECT gsm_key, actuator, day_night, auto_manual_mode, run_status, count(*) AS n_rows,
       count(*) FILTER (place = 0) AS n_closed, count(*) FILTER (place = 100) AS n_open,
       count(DISTINCT place) AS n_positions, min(place) AS min_position, max(place) AS max_position,
       avg(place) AS mean_position, avg(temperature) FILTER (run_status = 1) AS running_temp
FROM states GROUP BY ALL
