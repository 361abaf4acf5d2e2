SELECT * FROM (
    SELECT
        nullif(ticketno, '') AS ticketno,
        flightno AS flight_number,
        CASE WHEN regexp_full_match(flightdate, '\d{4}-\d{2}-\d{2}|\d{8}') AND flightdate NOT LIKE '0000%'
            THEN try_strptime(replace(flightdate, '-', ''), '%Y%m%d')::DATE END AS flight_departure_date,
        CASE WHEN regexp_full_match(issuedate, '\d{4}-\d{2}-\d{2}|\d{8}') AND issuedate NOT LIKE '0000%'
            THEN try_strptime(replace(issuedate, '-', ''), '%Y%m%d')::DATE END AS capture_date,
        nullif(carrier, '') AS airline_code,
        nullif(bookingclass, '') AS fare_class,
        nullif(cabinclass, '') AS cabin_code,
        nullif(startseg, '') AS startseg,
        CASE WHEN isfinite(fare) THEN fare END AS fare,
        nullif(discountcode, '') AS discountcode,
        coupons AS as_exported
    FROM coupons
)
WHERE flight_departure_date IS NOT NULL AND capture_date IS NOT NULL
