WITH latest AS (
    SELECT building_id, ts, CASE WHEN isfinite(COLUMNS('temp|fan|fcu')) THEN COLUMNS('temp|fan|fcu') END
    FROM hvac_readings WHERE ts IS NOT NULL
    QUALIFY reading_id = max(reading_id) OVER (PARTITION BY building_id, ts)
),
floors AS (
    SELECT building_id, '1F' AS floor, ts, outdoor_temp, ahu05_return_temp AS return_temp,
           ahu05_supply_temp AS supply_temp, ahu05_mixed_temp AS mixed_temp, ahu05_fan_minutes AS fan_minutes,
           coalesce(fcu_1f_1, 0) + coalesce(fcu_1f_2, 0) AS fcu_on
    FROM latest
    UNION ALL
    SELECT building_id, '2F', ts, outdoor_temp, ahu06_return_temp, ahu06_supply_temp, ahu06_mixed_temp,
           ahu06_fan_minutes, coalesce(fcu_2f_1, 0) + coalesce(fcu_2f_2, 0)
    FROM latest
    UNION ALL
    SELECT building_id, '3F', ts, outdoor_temp, ahu07_return_temp, ahu07_supply_temp, ahu07_mixed_temp,
           ahu07_fan_minutes, coalesce(fcu_3f_1, 0) + coalesce(fcu_3f_2, 0)
    FROM latest
),
masked AS (
    SELECT *, row_number() OVER w AS x,
           if(outdoor_temp - lag(outdoor_temp) OVER w > 3, NULL, outdoor_temp) AS outdoor,
           if(return_temp = 0 AND abs(lag(return_temp) OVER w) > 3, NULL, return_temp) AS room
    FROM floors WINDOW w AS (PARTITION BY building_id, floor ORDER BY ts)
),
supported AS (
    SELECT *,
           lag(if(outdoor IS NULL, NULL, {x: x, y: outdoor}) IGNORE NULLS) OVER w AS p,
           lead(if(outdoor IS NULL, NULL, {x: x, y: outdoor}) IGNORE NULLS) OVER w AS q,
           lag(if(room IS NULL, NULL, {x: x, y: room}), 2 IGNORE NULLS) OVER w AS a,
           lag(if(room IS NULL, NULL, {x: x, y: room}) IGNORE NULLS) OVER w AS b,
           lead(if(room IS NULL, NULL, {x: x, y: room}) IGNORE NULLS) OVER w AS c
    FROM masked WINDOW w AS (PARTITION BY building_id, floor ORDER BY ts)
)
SELECT building_id, floor, ts,
       coalesce(outdoor, p.y + (q.y - p.y) / (q.x - p.x) * (x - p.x), p.y) AS outdoor_temp,
       coalesce(room, a.y * (x - b.x) * (x - c.x) / ((a.x - b.x) * (a.x - c.x))
                    + b.y * (x - a.x) * (x - c.x) / ((b.x - a.x) * (b.x - c.x))
                    + c.y * (x - a.x) * (x - b.x) / ((c.x - a.x) * (c.x - b.x))) AS return_temp,
       supply_temp, mixed_temp, fan_minutes, fcu_on
FROM supported
