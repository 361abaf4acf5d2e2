-- uses: telemetry_values, telemetry_gap_fill
WITH cells AS (
    SELECT controller_id, event_date_min, x, field, v AS measured, coalesce(v, filled) AS v,
           if(x <= 4 * length // 5, 'train', 'test') AS split
    FROM telemetry_values LEFT JOIN telemetry_gap_fill USING (controller_id, event_date_min, field)
),
parts AS (
    SELECT controller_id, event_date_min, split, 'feature' AS role, field, v FROM cells
    WHERE field IN (SELECT field FROM cells WHERE split = 'train' GROUP BY field HAVING count(DISTINCT measured) > 1)
    UNION ALL
    SELECT controller_id, event_date_min, split, 'feature', unnest(['month', 'hour', 'season']),
           unnest([month(event_date_min), hour(event_date_min), month(event_date_min) % 12 // 3 + 1])
    FROM cells WHERE field = 'day_night'
    UNION ALL
    SELECT controller_id, event_date_min, split, 'target', field,
           lead(v, 30) OVER (PARTITION BY controller_id, split, field ORDER BY x)
    FROM cells WHERE starts_with(field, 'sensor_inner_') OR starts_with(field, 'sensor_plantation_')
),
complete AS (
    SELECT *, field IN ('day_night', 'month', 'hour', 'season') OR ends_with(field, 'run_status') AS category
    FROM parts QUALIFY bool_and(v IS NOT NULL) OVER (PARTITION BY controller_id, event_date_min)
),
encoded AS (
    SELECT controller_id, event_date_min, split, role, field AS name, v FROM complete WHERE NOT category
    UNION ALL
    SELECT controller_id, event_date_min, split, role, field || '_' || regexp_replace(level::VARCHAR, '\.0$', ''),
           (v = level)::INT
    FROM complete JOIN (SELECT DISTINCT field, v AS level FROM complete WHERE category AND split = 'train')
    USING (field)
),
ranges AS (
    SELECT role, name, min(v) AS low, if(max(v) - min(v) < 1e-9, 1, max(v) - min(v)) AS width
    FROM encoded WHERE split = 'train' GROUP BY ALL
)
SELECT controller_id, event_date_min, split,
       list((v - low) / width ORDER BY name) FILTER (role = 'feature') AS features,
       list((v - low) / width ORDER BY name) FILTER (role = 'target') AS targets
FROM encoded LEFT JOIN ranges USING (role, name)
GROUP BY ALL
