WITH clean AS (
    SELECT board_id, source_file, trade_date, grade,
           CASE WHEN isfinite(COLUMNS('^(?:price|heads)_')) THEN COLUMNS('^(?:price|heads)_') END
    FROM (SELECT DISTINCT * FROM market_prices)
),
checks AS (
    SELECT board_id, source_file, trade_date, grade,
           unnest(['price_north', 'price_south', 'price_total', 'heads_north', 'heads_south', 'heads_total'])
               AS measure,
           unnest([price_north, price_south, price_total, heads_north, heads_south, heads_total]) AS published,
           unnest([list_avg([price_n1, price_n2]), list_avg([price_s1, price_s2]), list_avg([price_north, price_south]),
                   list_sum([0, heads_n1, heads_n2]), list_sum([0, heads_s1, heads_s2]),
                   list_sum([0, heads_north, heads_south])]) AS expected
    FROM clean
)
SELECT *, published - expected AS difference FROM checks WHERE abs(difference) > 0.5
