SELECT color_cd, coalesce(o.n, 0) AS order_rows, coalesce(p.n, 0) AS product_rows,
       CASE WHEN p.n IS NULL THEN 'orders_only' WHEN o.n IS NULL THEN 'products_only' ELSE 'both' END AS presence,
       lower(color_cd) AS folded, count(*) OVER alike AS spellings, count(p.n) OVER alike > 0 AS known_ignoring_case
FROM (SELECT color_cd, count(*) AS n FROM shop_orders GROUP BY 1) o
FULL JOIN (SELECT color_cd, count(*) AS n FROM products GROUP BY 1) p USING (color_cd)
WHERE color_cd IS NOT NULL WINDOW alike AS (PARTITION BY lower(color_cd))
