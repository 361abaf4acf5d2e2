-- uses: booking_curves
SELECT flight_number, flight_departure_date, capture_date, airline_code, fare_class,
       sold_seats, available_seats, total_sold_seats, before_ss,
       cabin_authorised_cap - total_sold_seats AS remain_seats, remain_days,
       hour(leg_departure_date_time)::INT AS departure_hour,
       minute(leg_departure_date_time)::INT AS departure_minute,
       departure_hour * 60 + departure_minute AS minute_of_day,
       (isodow(leg_departure_date_time) - 1)::INT AS departureweekday,
       (isodow(capture_date) - 1)::INT AS issueweekday
FROM (SELECT DISTINCT * FROM bookings WHERE cabin_code = 'Y')
JOIN booking_curves USING (flight_number, flight_departure_date, capture_date, cabin_code)
JOIN (SELECT DISTINCT * FROM flights WHERE cabin_class = 'Y') USING (flight_number, flight_departure_date)
