WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY prod_cd) AS n
    FROM (SELECT DISTINCT ord_no, prod_cd FROM shop_orders WHERE prod_cd IS NOT NULL)
)
SELECT a.prod_cd AS item_id, row_number() OVER (PARTITION BY a.prod_cd ORDER BY count(*) DESC, b.prod_cd)::INT AS rank,
       b.prod_cd AS other_id, count(*) AS baskets, count(*) / max(a.n) AS confidence
FROM contents a JOIN contents b USING (ord_no) WHERE a.prod_cd <> b.prod_cd
GROUP BY a.prod_cd, b.prod_cd HAVING count(*) >= 5 QUALIFY rank <= 10
