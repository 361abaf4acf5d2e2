WITH prices AS (
    SELECT grade, price_total AS price FROM market_prices WHERE grade IS NOT NULL AND isfinite(price_total)
),
bins AS (
    SELECT grade, min(price) AS lo, max(price) AS hi, unnest(range(if(min(price) = max(price), 1, 10)))::INT AS bin
    FROM prices GROUP BY grade
)
SELECT grade, bin, lo + bin * (hi - lo) / 10 AS lower_edge, lo + (bin + 1) * (hi - lo) / 10 AS upper_edge,
       count(*) FILTER (lo = hi OR bin = if(price = hi, 9, floor(10 * (price - lo) / (hi - lo)))) AS n_rows
FROM bins JOIN prices USING (grade) GROUP BY grade, bin, lo, hi
