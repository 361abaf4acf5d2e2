-- uses: dated_coupons
SELECT * EXCLUDE (as_exported) FROM dated_coupons
WHERE cabin_code = 'Y'
  AND fare_class IN (SELECT l.fare_class.class_value FROM lookups l WHERE l.fare_class.class_group = 'economic')
