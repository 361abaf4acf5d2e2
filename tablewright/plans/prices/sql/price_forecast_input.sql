WITH used AS (SELECT * FROM market_prices WHERE trade_date IS NOT NULL AND grade NOT IN ('sow', 'offgrade')),
prices AS (
    SELECT board_id, grade, trade_date, max(price_total) FILTER (isfinite(price_total)) AS price
    FROM (SELECT * FROM used QUALIFY source_file = max(source_file) OVER (PARTITION BY board_id, grade, trade_date))
    GROUP BY ALL
),
boards AS (SELECT board_id, list_sort(list(DISTINCT trade_date)) AS dates FROM used GROUP BY board_id),
days AS (
    SELECT board_id, grade, unnest(generate_series(dates[1], dates[-1], INTERVAL 1 DAY))::DATE AS trade_date,
           dates[4 * len(dates) // 5 + 1] AS cutoff
    FROM boards JOIN (SELECT DISTINCT board_id, grade FROM used) USING (board_id)
)
SELECT board_id, grade, trade_date,
       coalesce(last_value(price IGNORE NULLS) OVER (PARTITION BY board_id, grade ORDER BY trade_date),
                last_value(price IGNORE NULLS) OVER (PARTITION BY board_id, grade ORDER BY trade_date DESC)) AS demand,
       price IS NULL AS imputed, if(trade_date <= cutoff, 'train', 'test') AS split
FROM days LEFT JOIN prices USING (board_id, grade, trade_date)
