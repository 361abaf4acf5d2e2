WITH commands AS (SELECT DISTINCT message_id, unnest(control) FROM greenhouse_feed WHERE control IS NOT NULL)
SELECT client_ip IS NOT NULL AS remote, field, count(v) AS n_values, count(DISTINCT v) AS n_distinct,
       count(DISTINCT lower(v)) AS n_distinct_folded, count(*) AS n_commands, count(v) / count(*) AS filled_rate
FROM (SELECT COLUMNS(*)::VARCHAR FROM commands)
UNPIVOT INCLUDE NULLS (v FOR field IN (device_no, command, duration, actor, reason))
GROUP BY ALL
