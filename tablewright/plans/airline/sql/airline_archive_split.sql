WITH coupon AS (
    SELECT
        CASE WHEN regexp_full_match(issuedate, '\d{4}-\d{2}-\d{2}|\d{8}') AND issuedate NOT LIKE '0000%'
            THEN try_strptime(replace(issuedate, '-', ''), '%Y%m%d') END AS filed,
        (nullif(ticketno, ''), flightno, nullif(flightdate, ''), nullif(issuedate, ''), nullif(carrier, ''),
         nullif(bookingclass, ''), nullif(cabinclass, ''), nullif(startseg, ''), if(isnan(fare), NULL, fare),
         nullif(discountcode, '')) AS content
    FROM coupons
)
SELECT 'coupon' AS dataset, year(filed)::INT AS year, month(filed)::INT AS month, NULL::INT AS day,
       count(*) AS rows_in, count(DISTINCT content) AS rows_out
FROM coupon GROUP BY ALL
UNION ALL
SELECT 'booking', year(capture_date)::INT, month(capture_date)::INT, NULL, count(*), count(DISTINCT b)
FROM bookings b GROUP BY ALL
UNION ALL
SELECT 'flight', year(flight_departure_date)::INT, month(flight_departure_date)::INT,
       day(flight_departure_date)::INT, count(*), count(DISTINCT f)
FROM flights f GROUP BY ALL
