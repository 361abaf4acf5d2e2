-- uses: staged_coupons
SELECT date_trunc('month', flight_departure_date)::DATE AS month_start, count(*) AS tickets,
       count(*) FILTER (NOT booked) AS without_booking, count(*) FILTER (NOT listed) AS without_flight,
       count(*) FILTER (NOT (booked AND listed)) AS lost
FROM (
    SELECT flight_departure_date,
           EXISTS (SELECT 1 FROM bookings b WHERE b.cabin_code = 'Y' AND b.flight_number = c.flight_number
                   AND b.flight_departure_date = c.flight_departure_date AND b.capture_date = c.capture_date
                   AND b.airline_code = c.airline_code AND b.fare_class = c.fare_class) AS booked,
           EXISTS (SELECT 1 FROM flights f WHERE f.cabin_class = 'Y' AND f.flight_number = c.flight_number
                   AND f.flight_departure_date = c.flight_departure_date) AS listed
    FROM (SELECT DISTINCT * FROM staged_coupons) c
)
GROUP BY ALL
