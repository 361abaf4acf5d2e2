-- uses: list_fare_restoration
WITH fares AS (
    SELECT month(flight_departure_date)::INT AS month, abs(flight_number % 2)::INT AS direction, fix_fare
    FROM list_fare_restoration WHERE flight_number IS NOT NULL
),
fences AS (
    SELECT month, direction, count(*) AS tickets,
           quantile_cont(fix_fare, 0.25) AS q1, quantile_cont(fix_fare, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM fares GROUP BY month, direction
)
SELECT fences.*, count(fix_fare) AS outliers, count(fix_fare) / any_value(tickets) AS outlier_share,
       list_sort(list_distinct(list(floor(round(fix_fare, 6) / 1000) * 1000))) AS outlier_bands
FROM fences
LEFT JOIN fares ON fares.month = fences.month AND fares.direction = fences.direction
               AND (fix_fare <= lower_fence + 1e-6 OR fix_fare >= upper_fence - 1e-6)
GROUP BY ALL
