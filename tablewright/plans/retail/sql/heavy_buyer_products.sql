-- uses: purchases
WITH heavy AS (
    SELECT DISTINCT usr_id, prod_cd FROM (SELECT DISTINCT * FROM purchases)
    QUALIFY count(*) OVER (PARTITION BY usr_id) >= 100
),
names AS (
    SELECT prod_nm, count(DISTINCT p) AS n_listings, count(DISTINCT usr_id) AS n_buyers
    FROM products p JOIN heavy ON heavy.prod_cd = p.prod_cd WHERE prod_nm IS NOT NULL GROUP BY prod_nm
)
SELECT row_number() OVER (ORDER BY n_listings DESC, n_buyers DESC, prod_nm)::INT AS rank, * FROM names
QUALIFY rank <= 20
