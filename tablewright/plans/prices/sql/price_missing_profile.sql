WITH cells AS (
    SELECT measure, v, unnest(['all', 'grade', 'weekday', 'holiday']) AS dimension,
           unnest(['all', grade, (isodow(trade_date) - 1)::VARCHAR, kind_of_day]) AS segment
    FROM (
        SELECT *, CASE WHEN trade_date IN (SELECT holiday.holiday_date FROM lookups) THEN 'holiday'
                       WHEN trade_date IS NOT NULL THEN 'non-holiday' END AS kind_of_day
        FROM market_prices
    ) UNPIVOT INCLUDE NULLS (v FOR measure IN (COLUMNS('^(price|heads)_')))
)
SELECT measure, dimension, segment, count(*) AS n_rows, count(*) FILTER (v IS NULL OR isnan(v)) AS n_missing,
       count(*) FILTER (v = 0) AS n_zero, n_missing / n_rows AS missing_rate, n_zero / n_rows AS zero_rate
FROM cells GROUP BY measure, dimension, segment
