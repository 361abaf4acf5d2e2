-- uses: idle_readings
SELECT building_id, floor, count(*) AS n_readings, min(gap) AS min_gap, max(gap) AS max_gap, avg(gap) AS mean_gap,
       median(gap) AS median_gap, var_samp(gap) AS var_gap, stddev_samp(gap) AS std_gap
FROM (SELECT *, return_temp - outdoor_temp AS gap FROM idle_readings)
GROUP BY ALL
