-- uses: heating_runs
SELECT building_id, floor, a.ts AS start_ts, (row_number() OVER later)::INT AS horizon,
       a.return_temp AS start_temp, a.outdoor_temp, b.return_temp AS target_temp,
       sum(b.fan_minutes) OVER later AS operation_time
FROM heating_runs a JOIN heating_runs b USING (building_id, floor, day)
WHERE b.ts > a.ts
WINDOW later AS (PARTITION BY building_id, floor, a.ts ORDER BY b.ts)
QUALIFY horizon <= 50
