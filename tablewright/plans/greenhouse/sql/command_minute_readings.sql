-- uses: move_commands, telemetry_flatten
SELECT controller_id, event_date_min, top_window_1, top_window_2, side_window_1 FROM telemetry_flatten t
WHERE EXISTS (
    SELECT 1 FROM move_commands c
    WHERE c.controller_id = t.controller_id AND c.event_date_min = date_trunc('minute', t.event_date_min)
)
