-- uses: purchases
WITH lines AS (SELECT DISTINCT * FROM purchases),
counts AS (
    SELECT 'user' AS entity, count(*) AS n FROM lines GROUP BY usr_id
    UNION ALL
    SELECT 'product', count(*) FROM lines GROUP BY prod_cd
)
SELECT entity, count(n) AS n_keys, min(n) AS min_events, max(n) AS max_events, avg(n) AS mean_events,
       median(n) AS median_events, count(*) FILTER (n >= 2) AS at_least_2, count(*) FILTER (n >= 5) AS at_least_5,
       count(*) FILTER (n >= 10) AS at_least_10, count(*) FILTER (n >= 100) AS at_least_100,
       count(*) FILTER (n >= 200) AS at_least_200
FROM (VALUES ('user'), ('product')) entities(entity) LEFT JOIN counts USING (entity) GROUP BY entity
