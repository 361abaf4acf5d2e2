SELECT freq, prod_cd AS item_id, period_start, sum(coalesce(prod_qty, 0))::BIGINT AS demand,
       period_start < DATE '2022-01-01' AS is_train
FROM (
    SELECT *, unnest(['D', 'M']) AS freq, unnest([reg_dt::DATE, date_trunc('month', reg_dt)::DATE]) AS period_start
    FROM shop_orders WHERE prod_cd IS NOT NULL AND reg_dt IS NOT NULL
)
GROUP BY freq, prod_cd, period_start
