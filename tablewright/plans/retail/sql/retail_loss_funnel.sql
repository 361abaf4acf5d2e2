-- uses: member_orders, current_products
WITH o1 AS (SELECT * FROM member_orders WHERE prod_cd IS NULL OR NOT regexp_matches(prod_cd, '^(Y|TK|2800$)')),
m1 AS (SELECT * FROM members WHERE age IS DISTINCT FROM 2022),
o2 AS (SELECT * FROM o1 SEMI JOIN members USING (usr_id) SEMI JOIN current_products USING (prod_cd)),
p2 AS (SELECT * FROM current_products SEMI JOIN o2 USING (prod_cd)),
m2 AS (SELECT * FROM m1 SEMI JOIN o2 USING (usr_id)),
counts(dataset, rows_raw, remaining) AS (
    SELECT 'orders', (SELECT count(*) FROM shop_orders), [(SELECT count(*) FROM o1), count(*), count(DISTINCT o2)]
    FROM o2
    UNION ALL
    SELECT 'products', (SELECT count(*) FROM products),
           [(SELECT count(*) FROM current_products), count(*), count(DISTINCT p2)] FROM p2
    UNION ALL
    SELECT 'members', (SELECT count(*) FROM members), [(SELECT count(*) FROM m1), count(*), count(DISTINCT m2)] FROM m2
)
SELECT *, 1 - rows_left / nullif(rows_raw, 0) AS loss_rate
FROM (
    SELECT dataset, unnest(['filtered', 'matched', 'distinct']) AS stage, rows_raw, unnest(remaining) AS rows_left
    FROM counts
)
