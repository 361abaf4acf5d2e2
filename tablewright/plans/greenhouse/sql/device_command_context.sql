WITH commands AS (
    SELECT DISTINCT message_id, gsm_key, controller_id, unnest(control) FROM greenhouse_feed WHERE control IS NOT NULL
),
devices AS (SELECT DISTINCT ON (gsm_key, controller_id, device_no) * FROM greenhouse_devices ORDER BY entry_id DESC),
controllers AS (SELECT DISTINCT ON (gsm_key, controller_id) * FROM greenhouse_controllers ORDER BY entry_id DESC),
sites AS (SELECT DISTINCT ON (gsm_key) * FROM greenhouse_sites ORDER BY entry_id DESC),
linked AS (
    SELECT message_id, coalesce(m.gsm_key, d.gsm_key) AS gsm_key,
           coalesce(m.controller_id, d.controller_id) AS controller_id, coalesce(m.device_no, d.device_no) AS device_no,
           CASE WHEN message_id IS NULL THEN 'never_commanded' WHEN d.entry_id IS NULL THEN 'unlisted'
                ELSE 'commanded' END AS status,
           event_date, command, duration, actor, reason, client_ip, device_kind, device_name, nickname,
           controller_model, firmware, site_name, region, crop
    FROM commands m
    FULL JOIN devices d ON d.gsm_key = m.gsm_key AND d.controller_id = m.controller_id AND d.device_no = m.device_no
    LEFT JOIN controllers c ON c.gsm_key = d.gsm_key AND c.controller_id = d.controller_id
    LEFT JOIN sites s ON s.gsm_key = c.gsm_key
)
SELECT *, count(message_id) OVER (PARTITION BY gsm_key, controller_id, device_no) AS n_commands FROM linked
