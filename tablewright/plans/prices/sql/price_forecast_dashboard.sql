-- uses: actual_prices, price_forecast_input, price_baseline_forecast
SELECT board_id, trade_date, grade, measure, value, tag
FROM actual_prices
LEFT JOIN (SELECT board_id, max(trade_date) AS cutoff FROM price_forecast_input WHERE split = 'train' GROUP BY ALL)
    USING (board_id)
WHERE trade_date <= coalesce(cutoff, trade_date)
UNION ALL
SELECT board_id, forecast_date, grade, 'price_total', p50, 'forecast' FROM price_baseline_forecast
UNION ALL
SELECT DISTINCT board_id, forecast_date, unnest(['sow', 'offgrade']), 'price_total', NULL, 'forecast'
FROM price_baseline_forecast
