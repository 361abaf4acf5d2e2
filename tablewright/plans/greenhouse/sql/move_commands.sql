SELECT DISTINCT controller_id, control.device_no, control.command,
       try_strptime(control.event_date[:16], '%Y-%m-%d %H:%M') AS event_date_min
FROM greenhouse_feed
WHERE control.command IN ('Open', 'Close') AND control.device_no IS NOT NULL AND control.duration IS DISTINCT FROM 0
  AND regexp_matches(control.event_date, '^\d{4}-\d\d-\d\d \d\d:\d\d') AND event_date_min IS NOT NULL
