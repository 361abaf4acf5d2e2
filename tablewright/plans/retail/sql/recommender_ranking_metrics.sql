-- uses: purchases
WITH runs AS (SELECT * FROM (VALUES (1), (2), (5)) v(min_events), (VALUES ('purchases'), ('buyers')) m(model)),
training AS (
    SELECT min_events, model, usr_id, prod_cd FROM purchases, runs WHERE reg_dt < DATE '2022-04-01'
    QUALIFY count(*) OVER (PARTITION BY min_events, model, usr_id) >= min_events
),
items AS (
    SELECT min_events, model, prod_cd, if(model = 'buyers', count(DISTINCT usr_id), count(*)) AS score
    FROM training GROUP BY min_events, model, prod_cd
),
rankings AS (SELECT min_events, model, list(prod_cd ORDER BY score DESC, prod_cd) AS ranking FROM items GROUP BY ALL),
users AS (SELECT min_events, model, usr_id, list(DISTINCT prod_cd) AS bought FROM training GROUP BY ALL),
later AS (
    SELECT usr_id, list(DISTINCT prod_cd) AS wanted FROM purchases WHERE reg_dt >= DATE '2022-04-01' GROUP BY ALL
),
lists AS (
    SELECT min_events, model, len(ranking) AS n_items,
           [i FOR i IN ranking[:25 + len(bought)] IF NOT list_contains(bought, i)][:25] AS listed,
           [i FOR i IN wanted IF NOT list_contains(bought, i)] AS relevant
    FROM users JOIN rankings USING (min_events, model) LEFT JOIN later USING (usr_id)
),
judged AS (
    SELECT *, len(relevant) > 0 AS counts,
           [coalesce(list_contains(relevant, listed[r]), false)::INT FOR r IN range(1, 26)] AS hits,
           [coalesce(list_contains(relevant, listed[r]), false)::INT / log2(r + 1) FOR r IN range(1, 26)] AS gains,
           [1 / log2(r + 1) FOR r IN range(1, len(relevant) + 1)] AS ideal
    FROM lists
)
SELECT min_events, model, count(*) FILTER (counts) AS n_users,
       avg(list_sum(gains[:5]) / list_sum(ideal[:5])) AS ndcg_5,
       avg(list_sum(gains[:10]) / list_sum(ideal[:10])) AS ndcg_10,
       avg(list_sum(gains[:25]) / list_sum(ideal[:25])) AS ndcg_25,
       avg(list_sum(hits[:5]) / 5) FILTER (counts) AS precision_5,
       avg(list_sum(hits[:10]) / 10) FILTER (counts) AS precision_10,
       avg(list_sum(hits[:25]) / 25) FILTER (counts) AS precision_25,
       list_unique(flatten(list(listed))) / max(n_items) AS coverage
FROM runs LEFT JOIN judged USING (min_events, model) GROUP BY min_events, model
