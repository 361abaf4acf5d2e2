WITH triples AS MATERIALIZED (
    SELECT row_number() OVER () AS id, prod_qty, prod_prc, age,
           ['channel_' || ord_channel, 'brand_' || if(brnd_nm = 'Jorquist', 'Brenvik', brnd_nm),
            'buy_gender_' || p.gender, 'gender_' || m.gender] AS flags
    FROM (SELECT DISTINCT * FROM shop_orders)
    JOIN (SELECT DISTINCT * FROM products) p USING (prod_cd, color_cd)
    JOIN (SELECT DISTINCT * FROM members WHERE age IS DISTINCT FROM 2022) m USING (usr_id)
),
cells AS (
    SELECT id, unnest(['prod_qty', 'prod_prc', 'age']) AS name, unnest([prod_qty, prod_prc, age])::DOUBLE AS v
    FROM triples
    UNION ALL
    SELECT id, name, list_contains(flags, name)::INT
    FROM triples, (SELECT DISTINCT unnest(flags) AS name FROM triples) WHERE name IS NOT NULL
)
SELECT a.name AS attribute_a, b.name AS attribute_b, count(a.v + b.v) AS n_rows,
       if(min(a.v + 0 * b.v) < max(a.v + 0 * b.v) AND min(b.v + 0 * a.v) < max(b.v + 0 * a.v), corr(a.v, b.v), NULL)
           AS r,
       coalesce(abs(r) > 0.6, false) AS strong
FROM cells a JOIN cells b USING (id) WHERE a.name < b.name GROUP BY a.name, b.name
