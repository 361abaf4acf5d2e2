-- uses: heating_runs
SELECT building_id, floor, day AS episode_date, min(ts) AS start_ts,
       first(return_temp ORDER BY ts) AS start_temp, first(outdoor_temp ORDER BY ts) AS outdoor_temp,
       first(supply_temp ORDER BY ts) AS supply_temp, first(mixed_temp ORDER BY ts) AS mixed_temp,
       last(return_temp ORDER BY ts) AS target_temp, sum(fan_minutes) AS operation_time,
       count(*)::INT AS n_readings, if(day < DATE '2022-11-01', 'train', 'test') AS split
FROM heating_runs
GROUP BY building_id, floor, day
