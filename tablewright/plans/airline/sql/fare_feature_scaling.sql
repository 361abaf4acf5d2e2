-- uses: fare_analysis_table
WITH cells AS (
    UNPIVOT fare_analysis_table
    ON before_ss, sold_seats, available_seats, remain_seats, remain_days, peak, premium INTO NAME feature VALUE x
),
fitted AS (
    SELECT feature, min(x) AS low, max(x) - min(x) AS width, avg(x) AS mean, stddev_pop(x) AS deviation,
           quantile_cont(x, 0.5) AS middle, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS spread
    FROM cells WHERE year = 2021 GROUP BY feature
)
SELECT ticketno, flight_number, flight_departure_date, capture_date, feature, x::DOUBLE AS value,
       (x - low) / if(width = 0, 1, width) AS minmax,
       (x - mean) / if(deviation = 0, 1, deviation) AS standard,
       (x - middle) / if(spread = 0, 1, spread) AS robust
FROM cells LEFT JOIN fitted USING (feature)
