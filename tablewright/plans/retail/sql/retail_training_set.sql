-- uses: retail_interactions, retail_user_profiles, retail_catalog
SELECT *, count(*) OVER (PARTITION BY user_id) AS user_events, count(*) OVER (PARTITION BY item_id) AS item_events
FROM (
    SELECT user_id, item_id, event_time, event_type FROM retail_interactions
    WHERE variant = 'nm' AND support = 5 AND item_id IN (SELECT item_id FROM retail_catalog)
      AND user_id IN (SELECT user_id FROM retail_user_profiles WHERE under_60)
    QUALIFY count(*) OVER (PARTITION BY item_id) > 5
)
