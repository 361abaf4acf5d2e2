-- uses: telemetry_flatten
SELECT *, starts_with(field, 'sensor_') AND field <> 'sensor_rain_1' AS continuous
FROM (
    SELECT *, row_number() OVER (PARTITION BY controller_id ORDER BY event_date_min) AS x,
           count(*) OVER (PARTITION BY controller_id) AS length
    FROM telemetry_flatten
)
UNPIVOT INCLUDE NULLS (v FOR field IN (COLUMNS('^(day_night|sensor_|top_window|side_window)')))
