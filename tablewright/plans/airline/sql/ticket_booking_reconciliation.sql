-- uses: dated_coupons, booking_curves
SELECT flight_number, flight_departure_date, capture_date, tickets, sold,
       coalesce(tickets, 0) - coalesce(sold, 0) AS difference,
       CASE WHEN sold IS NULL THEN 'tickets_only' WHEN tickets IS NULL THEN 'bookings_only'
            WHEN tickets = sold THEN 'equal' ELSE 'different' END AS status
FROM (
    SELECT flight_number, flight_departure_date, capture_date, count(DISTINCT as_exported) AS tickets
    FROM dated_coupons WHERE cabin_code = 'Y' AND flight_number IS NOT NULL GROUP BY ALL
)
FULL JOIN (SELECT * FROM booking_curves WHERE cabin_code = 'Y' AND sold <> 0)
    USING (flight_number, flight_departure_date, capture_date)
