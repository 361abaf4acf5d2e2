-- uses: telemetry_flatten
SELECT gsm_key, event_date_min::DATE AS weather_date, count(*) AS n_readings,
       min(sensor_outer_temperature_1) AS temp_min, max(sensor_outer_temperature_1) AS temp_max,
       avg(sensor_outer_temperature_1) AS temp_avg, avg(sensor_outer_light_1) AS light_avg,
       coalesce(sum(sensor_rain_1), 0) AS rain_total,
       list_sort(list_distinct(list(if(day_night = 1, hour(event_date_min)::INT, NULL)))) AS day_hours,
       list_sort(list_distinct(list(if(day_night = 2, hour(event_date_min)::INT, NULL)))) AS night_hours
FROM telemetry_flatten GROUP BY ALL
