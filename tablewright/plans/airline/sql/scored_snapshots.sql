-- uses: booking_curves
SELECT flight_number, flight_departure_date, capture_date, if(flight_number % 2 <> 0, 'HUB', 'ISL') AS startseg,
       total_sold_seats, cabin_authorised_cap - total_sold_seats AS remain_seats, remain_days,
       (hour(leg_departure_date_time) * 60 + minute(leg_departure_date_time))::INT AS minute_of_day
FROM booking_curves JOIN flights USING (flight_number, flight_departure_date)
WHERE cabin_code = 'Y' AND cabin_class = 'Y'
  AND cabin_authorised_cap IS NOT NULL AND leg_departure_date_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY flight_number, flight_departure_date, capture_date
    ORDER BY leg_departure_date_time DESC, cabin_authorised_cap DESC) = 1
