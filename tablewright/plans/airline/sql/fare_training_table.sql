-- uses: staged_coupons, sale_settings
SELECT * FROM (
    SELECT ticketno, flight_number, flight_departure_date, capture_date, fare_class, startseg, fare, sold_seats,
           total_sold_seats, remain_seats, remain_days, departure_hour, departure_minute, minute_of_day,
           departureweekday, issueweekday,
           (startseg = 'HUB')::INT AS startseg_hub, (startseg = 'ISL')::INT AS startseg_isl,
           (departureweekday = 0)::INT AS departureweekday_0, (departureweekday = 1)::INT AS departureweekday_1,
           (departureweekday = 2)::INT AS departureweekday_2, (departureweekday = 3)::INT AS departureweekday_3,
           (departureweekday = 4)::INT AS departureweekday_4, (departureweekday = 5)::INT AS departureweekday_5,
           (departureweekday = 6)::INT AS departureweekday_6,
           (issueweekday = 0)::INT AS issueweekday_0, (issueweekday = 1)::INT AS issueweekday_1,
           (issueweekday = 2)::INT AS issueweekday_2, (issueweekday = 3)::INT AS issueweekday_3,
           (issueweekday = 4)::INT AS issueweekday_4, (issueweekday = 5)::INT AS issueweekday_5,
           (issueweekday = 6)::INT AS issueweekday_6
    FROM (SELECT DISTINCT * FROM staged_coupons WHERE year(capture_date) BETWEEN 2013 AND 2022)
    JOIN sale_settings USING (flight_number, flight_departure_date, capture_date, airline_code, fare_class)
)
WHERE COLUMNS(*) IS NOT NULL
