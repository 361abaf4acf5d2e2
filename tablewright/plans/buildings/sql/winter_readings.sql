-- uses: hvac_floor_readings
SELECT *, ts::DATE AS day,
       return_temp - lag(return_temp) OVER (PARTITION BY building_id, floor ORDER BY ts) > 1e-9 AS rising,
       sum(fan_minutes) OVER (PARTITION BY building_id, floor, ts::DATE) > 60 AS heated
FROM hvac_floor_readings
QUALIFY month(ts) IN (11, 12, 1, 2, 3)
