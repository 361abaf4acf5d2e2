-- uses: purchases, current_products
WITH lines AS (SELECT * FROM purchases WHERE NOT regexp_matches(prod_cd, '^(Y|TK|2800$)')),
events AS (
    SELECT 'cd' AS variant, usr_id, prod_cd AS item_id, reg_dt FROM lines
    UNION ALL
    SELECT 'nm', usr_id, prod_nm, reg_dt
    FROM lines JOIN (SELECT DISTINCT prod_cd, prod_nm FROM current_products WHERE prod_nm IS NOT NULL) USING (prod_cd)
)
SELECT variant, usr_id AS user_id, item_id, floor(epoch(reg_dt))::BIGINT - 9 * 3600 AS event_time,
       'Purchase' AS event_type,
       CASE WHEN count(*) OVER own >= 5 THEN 5 WHEN count(*) OVER own >= 2 THEN 2 ELSE 1 END AS support
FROM events WINDOW own AS (PARTITION BY variant, usr_id)
