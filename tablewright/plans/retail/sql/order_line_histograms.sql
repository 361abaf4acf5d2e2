WITH bins AS (
    SELECT min(prod_prc) AS lo, max(prod_prc) AS hi, unnest(range(if(min(prod_prc) = max(prod_prc), 1, 20)))::INT AS bin
    FROM shop_orders
)
SELECT 'prod_prc' AS field, bin, lo + bin * (hi - lo) / 20 AS lower_edge, lo + (bin + 1) * (hi - lo) / 20 AS upper_edge,
       count(prod_prc) FILTER (lo = hi OR bin = least(20 * (prod_prc - lo) // nullif(hi - lo, 0), 19)) AS n_rows
FROM bins, shop_orders GROUP BY bin, lo, hi
UNION ALL
SELECT 'prod_qty', bin, low, high, count(*) FILTER (prod_qty >= low AND prod_qty < high)
FROM (VALUES (0, 1, 2), (1, 2, 10), (2, 10, 100), (3, 100, 2147483648)) bands(bin, low, high), shop_orders GROUP BY ALL
UNION ALL
SELECT 'prod_qty', -1, NULL, 1, count(*) FROM shop_orders WHERE prod_qty < 1 HAVING count(*) > 0
