WITH loads AS (
    SELECT flight_number, flight_departure_date, cabin_code, capture_date,
           sum(coalesce(sold_seats, 0))::BIGINT AS total_sold_seats
    FROM (SELECT DISTINCT * FROM bookings WHERE cabin_code IS NOT NULL)
    GROUP BY ALL
)
SELECT *,
       total_sold_seats - lag(total_sold_seats, 1, 0) OVER curve AS sold,
       coalesce(total_sold_seats - lag(total_sold_seats, 2) OVER curve, 0) AS before_ss,
       (flight_departure_date - capture_date)::INT AS remain_days
FROM loads
WINDOW curve AS (PARTITION BY flight_number, flight_departure_date, cabin_code ORDER BY capture_date)
