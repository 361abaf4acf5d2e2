-- uses: staged_coupons, sale_settings, fare_training_table
WITH period AS (SELECT * FROM staged_coupons WHERE year(capture_date) BETWEEN 2013 AND 2022),
c AS (SELECT DISTINCT * FROM period),
b AS (SELECT DISTINCT * FROM bookings WHERE cabin_code = 'Y'),
f AS (SELECT DISTINCT * FROM flights WHERE cabin_class = 'Y'),
pairs AS (SELECT * FROM c NATURAL JOIN b),
triples AS (SELECT * FROM pairs NATURAL JOIN f),
stages(stage, rows_before, rows_after) AS (VALUES
    ('coupon_filter', (SELECT count(*) FROM coupons), (SELECT count(*) FROM period)),
    ('coupon_dedupe', (SELECT count(*) FROM period), (SELECT count(*) FROM c)),
    ('booking_dedupe', (SELECT count(*) FROM bookings WHERE cabin_code = 'Y'), (SELECT count(*) FROM b)),
    ('flight_dedupe', (SELECT count(*) FROM flights WHERE cabin_class = 'Y'), (SELECT count(*) FROM f)),
    ('booking_join', (SELECT count(*) FROM c), (SELECT count(*) FROM pairs)),
    ('flight_join', (SELECT count(*) FROM pairs), (SELECT count(*) FROM triples)),
    ('drop_incomplete', (SELECT count(*) FROM triples), (SELECT count(*) FROM fare_training_table))
)
SELECT *, 1 - rows_after / nullif(rows_before, 0) AS loss_rate FROM stages
