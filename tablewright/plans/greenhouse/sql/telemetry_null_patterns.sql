-- uses: telemetry_values
WITH holes AS (SELECT field, (controller_id, x) AS reading FROM telemetry_values WHERE v IS NULL),
fields AS (SELECT field, count(*) AS n_null, list(reading ORDER BY reading) AS readings FROM holes GROUP BY field)
SELECT field, n_null, min(field) OVER alike AS group_leader, (count(*) OVER alike)::INT AS group_size,
       (SELECT count(*) FROM (SELECT reading FROM holes GROUP BY reading
           HAVING count(*) = (SELECT count(*) FROM fields)))
           AS n_all_null
FROM fields WINDOW alike AS (PARTITION BY readings)
