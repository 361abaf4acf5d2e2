-- uses: telemetry_values
SELECT field, count(*) - count(v) AS n_null, n_null / count(*) AS null_rate, count(DISTINCT v) AS n_distinct,
       min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value, median(v) AS median_value,
       stddev_samp(v) AS std_value,
       CASE WHEN max_value <= 100 THEN 'to_100' WHEN max_value <= 1000 THEN 'to_1000'
            WHEN max_value <= 10000 THEN 'to_10000' WHEN max_value > 10000 THEN 'above' END AS band,
       CASE n_distinct WHEN 0 THEN 'empty' WHEN 1 THEN 'constant' ELSE 'keep' END AS verdict
FROM telemetry_values GROUP BY field
