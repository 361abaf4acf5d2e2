-- uses: staged_coupons
WITH tickets AS (
    SELECT *, EXISTS (
        SELECT 1 FROM lookups l WHERE flight_departure_date BETWEEN l.season.peak_season_s AND l.season.peak_season_e
    )::INT AS peak,
    (SELECT arg_max(l.discount, entry_id) FROM lookups l
     WHERE l.discount.year = year(flight_departure_date) AND l.discount.discountcode = c.discountcode) AS entry
    FROM (SELECT DISTINCT * FROM staged_coupons) c
)
SELECT ticketno, flight_number, flight_departure_date, capture_date, airline_code, fare_class, startseg,
       discountcode, fare, peak,
       coalesce(if(peak = 1, entry.peak_season, entry.low_season), 0) AS rate,
       if(fare_class = 'Y', fare / nullif(1 - rate, 0), fare)
           + if(discountcode = 'CH' AND fare_class NOT IN ('A', 'B', 'D', 'E'), 5000, 0) AS fix_fare
FROM tickets
WHERE fix_fare <> 0
