-- uses: fare_analysis_table
WITH cells AS MATERIALIZED (
    UNPIVOT (SELECT row_number() OVER () AS id, * FROM fare_analysis_table)
    ON sold_seats, available_seats, total_sold_seats, before_ss, remain_seats, remain_days, departure_hour,
       departure_minute, minute_of_day, peak, weekend, premium
    INTO NAME field VALUE x
),
pairs AS (
    SELECT a.field, b.field AS other, coalesce(abs(nullif(corr(a.x, b.x), 'NaN')) > 0.8, false) AS strong
    FROM cells a JOIN cells b USING (id) WHERE a.field <> b.field GROUP BY ALL
)
SELECT field, sum(strong::INT)::INT AS partners, bool_or(strong AND other < field) AS redundant
FROM pairs GROUP BY field
