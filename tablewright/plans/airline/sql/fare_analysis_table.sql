-- uses: list_fare_restoration, sale_settings
WITH rules AS (
    SELECT arg_max(l.premium_rule, entry_id) AS entry FROM lookups l
    GROUP BY l.premium_rule.year, l.premium_rule.startseg, l.premium_rule.departureweekday
)
SELECT * FROM (
    SELECT ticketno, flight_number, flight_departure_date, capture_date, startseg,
           year(flight_departure_date)::INT AS year, month(flight_departure_date)::INT AS month, fix_fare,
           sold_seats, available_seats, total_sold_seats, before_ss, remain_seats, remain_days,
           departure_hour, departure_minute, minute_of_day, departureweekday, issueweekday, peak,
           entry.weekend AS weekend,
           CASE WHEN entry.option IS NOT NULL
                 AND (startseg = 'HUB' AND minute_of_day >= 720 OR startseg = 'ISL' AND minute_of_day < 720)
                THEN 0 ELSE entry.premium END AS premium,
           CASE WHEN peak = 1 THEN 'peak' WHEN premium = 1 THEN 'premium' WHEN weekend = 1 THEN 'weekend'
                ELSE 'weekday' END AS fare_basis
    FROM list_fare_restoration
    JOIN sale_settings USING (flight_number, flight_departure_date, capture_date, airline_code, fare_class)
    JOIN rules ON entry.year = year(flight_departure_date) AND entry.startseg = startseg
              AND entry.departureweekday = departureweekday
)
WHERE COLUMNS(*) IS NOT NULL
