-- uses: price_values
SELECT grade, measure, count(v) AS n_values, min(v) AS min_price, max(v) AS max_price, avg(v) AS mean_price,
       median(v) AS median_price, stddev_samp(v) AS std_price
FROM price_values WHERE grade IS NOT NULL GROUP BY ALL
