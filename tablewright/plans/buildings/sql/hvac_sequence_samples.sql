-- uses: winter_readings
WITH days AS (
    SELECT building_id, floor, day, list(return_temp ORDER BY ts) AS temperatures
    FROM winter_readings WHERE heated
    GROUP BY ALL HAVING count(*) = 96 AND count(return_temp) = 96
)
SELECT building_id, floor, day AS target_date, flatten(list(temperatures) OVER week) AS inputs,
       temperatures AS targets, day - min(day) OVER week = 7 AS contiguous,
       if(day < DATE '2022-04-01', 'train', 'test') AS split
FROM days
WINDOW week AS (PARTITION BY building_id, floor ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER week = 7
