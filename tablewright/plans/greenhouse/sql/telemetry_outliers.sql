-- uses: telemetry_values
WITH known AS (SELECT * FROM telemetry_values WHERE continuous AND v IS NOT NULL),
limits AS (
    SELECT controller_id, field, count(*) AS n_values, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3,
           avg(v) AS mean, stddev_samp(v) AS deviation
    FROM known GROUP BY ALL
)
SELECT controller_id, field, n_values, q1, q3,
       count(*) FILTER (v < q1 - 1.5 * (q3 - q1) - 1e-9 OR v > q3 + 1.5 * (q3 - q1) + 1e-9) AS iqr_outliers,
       count(*) FILTER (abs(v - mean) > 3 * deviation + 1e-9) AS z_outliers,
       iqr_outliers / n_values AS iqr_share, z_outliers / n_values AS z_share
FROM known JOIN limits USING (controller_id, field)
GROUP BY controller_id, field, n_values, q1, q3
