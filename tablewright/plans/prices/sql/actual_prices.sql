WITH delivered AS (SELECT DISTINCT * FROM market_prices WHERE trade_date IS NOT NULL AND grade IS NOT NULL),
ranges AS (
    SELECT board_id, source_file, min(trade_date) AS low, max(trade_date) AS high, list(DISTINCT grade) AS grades
    FROM delivered GROUP BY ALL
),
surviving AS (
    SELECT * FROM delivered d WHERE NOT EXISTS (
        SELECT 1 FROM ranges r
        WHERE r.board_id = d.board_id AND r.source_file > d.source_file
          AND d.trade_date BETWEEN r.low AND r.high AND list_contains(r.grades, d.grade)
    )
)
SELECT board_id, trade_date, grade, measure, if(isfinite(v), v, NULL) AS value, 'real' AS tag, source_file
FROM surviving UNPIVOT INCLUDE NULLS (v FOR measure IN (COLUMNS('^(price|heads)_')))
