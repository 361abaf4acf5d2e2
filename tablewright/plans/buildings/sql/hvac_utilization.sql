-- uses: hvac_floor_readings
WITH readings AS (SELECT *, date_trunc('month', ts)::DATE AS month_start FROM hvac_floor_readings),
months AS (
    SELECT building_id, floor, unnest(generate_series(low, high, INTERVAL 1 MONTH))::DATE AS month_start
    FROM (SELECT building_id, floor, min(month_start) AS low, max(month_start) AS high FROM readings GROUP BY ALL)
)
SELECT building_id, floor, month_start, count(ts) AS n_readings,
       coalesce(sum(fan_minutes), 0) / 60 AS fan_hours,
       coalesce(sum(fan_minutes) FILTER (fan_minutes > 0 AND fcu_on > 0), 0) / 60 AS joint_hours,
       (count(DISTINCT ts::DATE) FILTER (fan_minutes > 0))::INT AS active_days
FROM months LEFT JOIN readings USING (building_id, floor, month_start)
GROUP BY ALL
