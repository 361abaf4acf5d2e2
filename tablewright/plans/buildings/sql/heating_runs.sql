-- uses: winter_readings
SELECT * FROM (
    SELECT *, ts - lag(ts) OVER (PARTITION BY building_id, floor, day ORDER BY ts) AS gap
    FROM winter_readings WHERE fan_minutes > 0 AND fcu_on > 0 AND rising
)
QUALIFY coalesce(max(gap) OVER (PARTITION BY building_id, floor, day ORDER BY ts) <= INTERVAL 15 MINUTE, true)
