-- uses: purchases
SELECT basis, row_number() OVER (PARTITION BY basis ORDER BY if(basis = 'buyers', buyers, n) DESC, item_id)::INT
       AS rank,
       item_id, n AS purchases, buyers
FROM (
    SELECT unnest(['purchases', 'buyers']) AS basis, prod_cd AS item_id, count(*) AS n, count(DISTINCT usr_id) AS buyers
    FROM purchases GROUP BY prod_cd
)
QUALIFY rank <= 25
