-- uses: dated_coupons
SELECT row_number() OVER (ORDER BY remain_max, flight_number)::INT AS rank, *
FROM (
    SELECT flight_number, max(flight_departure_date - capture_date)::INT AS remain_max
    FROM dated_coupons WHERE flight_number IS NOT NULL GROUP BY ALL
)
QUALIFY rank <= 10
