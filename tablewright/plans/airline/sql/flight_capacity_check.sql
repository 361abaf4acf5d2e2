-- uses: booking_curves
WITH peaks AS (
    SELECT flight_number, flight_departure_date, cabin_code,
           total_sold_seats AS peak_seats, capture_date AS peak_date,
           (SELECT max(cabin_authorised_cap) FROM flights f
            WHERE f.flight_number = c.flight_number AND f.flight_departure_date = c.flight_departure_date
              AND f.cabin_class = c.cabin_code) AS capacity
    FROM booking_curves c
    QUALIFY row_number() OVER (
        PARTITION BY flight_number, flight_departure_date, cabin_code ORDER BY total_sold_seats DESC, capture_date) = 1
)
SELECT *, peak_seats / nullif(capacity, 0) AS load_factor, peak_seats > capacity AS overbooked FROM peaks
