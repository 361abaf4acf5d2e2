WITH absent AS (
    SELECT board_id, unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY))::DATE AS missing_date
    FROM market_prices GROUP BY board_id
    EXCEPT
    SELECT board_id, trade_date FROM market_prices
)
SELECT *, (isodow(missing_date) - 1)::INT AS weekday,
       EXISTS (SELECT 1 FROM lookups WHERE holiday.holiday_date = missing_date) AS is_holiday
FROM absent
