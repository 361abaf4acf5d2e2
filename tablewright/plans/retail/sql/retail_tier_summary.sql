-- uses: purchases
SELECT programme, tier, count(*) AS n_orders, count(DISTINCT usr_id) AS n_buyers,
       sum(prod_prc)::BIGINT AS total_price, avg(prod_prc) AS mean_price
FROM (SELECT DISTINCT * FROM purchases)
JOIN (
    SELECT DISTINCT usr_id, programme, tier FROM (UNPIVOT members ON COLUMNS('^tier_') INTO NAME programme VALUE tier)
)
    USING (usr_id)
WHERE tier IN ('bronze', 'silver', 'gold', 'vip') GROUP BY ALL
