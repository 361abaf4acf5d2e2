-- uses: purchases
WITH tags AS (
    SELECT prod_cd, true AS is_brand, brnd_nm AS tag FROM products
    UNION
    SELECT prod_cd, false, nullif(unnest(string_split(translate(category_s, ',/', '||'), '|')), '') FROM products
),
bought AS (SELECT DISTINCT usr_id, prod_cd FROM purchases),
affinities AS (SELECT usr_id, is_brand, tag, count(*) AS affinity FROM bought JOIN tags USING (prod_cd) GROUP BY ALL),
scores AS (
    SELECT usr_id, prod_cd, sum(affinity)::BIGINT AS score FROM affinities JOIN tags USING (is_brand, tag) GROUP BY ALL
)
SELECT usr_id AS user_id, row_number() OVER (PARTITION BY usr_id ORDER BY score DESC, prod_cd)::INT AS rank,
       prod_cd AS item_id, score, prod_cd NOT IN (SELECT prod_cd FROM bought) AS is_cold
FROM scores ANTI JOIN bought USING (usr_id, prod_cd) QUALIFY rank <= 10
