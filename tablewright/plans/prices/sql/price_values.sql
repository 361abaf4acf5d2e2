SELECT id, grade, measure, if(isfinite(v), v, NULL) AS v
FROM (SELECT row_number() OVER () AS id, * FROM market_prices)
UNPIVOT INCLUDE NULLS (v FOR measure IN (COLUMNS('^price_')))
