-- uses: winter_readings
WITH qualifying AS (
    SELECT * FROM winter_readings WHERE heated
    QUALIFY fan_minutes > 0 AND rising
         OR ts + INTERVAL 15 MINUTE
            = min(if(fan_minutes > 0 AND rising, ts, NULL)) OVER (PARTITION BY building_id, floor, day)
),
runs AS (
    SELECT * FROM (SELECT *, ts - lag(ts) OVER (PARTITION BY building_id, floor, day ORDER BY ts) AS gap
        FROM qualifying)
    QUALIFY coalesce(max(gap) OVER (PARTITION BY building_id, floor, day ORDER BY ts) <= INTERVAL 15 MINUTE, true)
)
SELECT building_id, floor, day AS episode_date, min(return_temp) AS start_temp, max(return_temp) AS target_temp,
       sum(fan_minutes) AS operation_time
FROM runs GROUP BY ALL
