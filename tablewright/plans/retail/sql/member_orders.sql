SELECT * FROM shop_orders
WHERE usr_id IS NULL
   OR usr_id <> (SELECT usr_id FROM shop_orders WHERE usr_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
