-- uses: purchases
WITH buyers AS (
    SELECT *, count(*) OVER (PARTITION BY prod_cd) AS n FROM (SELECT DISTINCT usr_id, prod_cd FROM purchases)
),
pairs AS (
    SELECT a.prod_cd AS item_id, b.prod_cd AS other_id, count(*) AS shared, count(*) / sqrt(max(a.n * b.n)) AS cosine
    FROM buyers a JOIN buyers b USING (usr_id) WHERE a.prod_cd <> b.prod_cd GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY round(cosine, 9) DESC, other_id)::INT AS rank,
       other_id, shared, cosine
FROM pairs QUALIFY rank <= 10
