-- uses: hvac_sequence_samples, warmup_validation_set
WITH points AS (
    SELECT building_id, floor, target_date AS episode_date, 15 * (i % 96) AS minute,
           round(avg(inputs[i + 1])::DECIMAL(30, 9), 2)::DOUBLE AS v
    FROM hvac_sequence_samples, range(672) t(i) GROUP BY ALL
),
rising AS (
    SELECT * FROM points
    QUALIFY v > lag(v) OVER (PARTITION BY building_id, floor, episode_date ORDER BY minute) AND minute >= 300
),
ramp AS (
    SELECT *, lag(v) OVER w <= 0.95::DOUBLE * v + 1e-9 AS steep FROM rising
    WINDOW w AS (PARTITION BY building_id, floor, episode_date ORDER BY minute)
    QUALIFY minute = min(minute) OVER w + 15 * (row_number() OVER w - 1)
),
levels AS (
    SELECT building_id, floor, episode_date, unnest([-1, 1]) AS sign,
           round(unnest([start_temp, target_temp]), 9) AS level
    FROM warmup_validation_set
),
lines AS (
    SELECT building_id, floor, episode_date, sign, level,
           CASE WHEN level < min(v) THEN (list({t: minute, v: v} ORDER BY minute) FILTER (steep))[1:2]
                WHEN level > max(v) THEN (list({t: minute, v: v} ORDER BY minute DESC) FILTER (steep))[1:2]
                ELSE [max({t: minute, v: v}) FILTER (v <= level), min({t: minute, v: v}) FILTER (v >= level)] END AS p
    FROM levels JOIN ramp USING (building_id, floor, episode_date)
    GROUP BY building_id, floor, episode_date, sign, level
),
times AS (
    SELECT *, p[1].t + if(p[1].v = p[2].v, 0, (level - p[1].v) / (p[2].v - p[1].v) * (p[2].t - p[1].t)) AS t FROM lines
),
estimates AS (
    SELECT building_id, floor, episode_date, if(count(t) = 2, sum(sign * t), NULL) AS predicted_minutes
    FROM times GROUP BY ALL
)
SELECT *, operation_time - predicted_minutes AS error
FROM warmup_validation_set
SEMI JOIN points USING (building_id, floor, episode_date)
LEFT JOIN estimates USING (building_id, floor, episode_date)
