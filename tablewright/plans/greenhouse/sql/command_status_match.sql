-- uses: move_commands, telemetry_flatten
WITH devices AS (SELECT unnest(arg_max(device, entry_id)) FROM lookups GROUP BY device.device_no)
SELECT controller_id, device_no, command, gsm_key IS NOT NULL AS has_reading,
       CASE actuator WHEN 'top_window_1' THEN top_window_1_run_status WHEN 'top_window_2' THEN top_window_2_run_status
                     WHEN 'side_window_1' THEN side_window_1_run_status END AS run_status,
       actuator, nickname, count(*) AS n_minutes
FROM move_commands LEFT JOIN devices USING (device_no) LEFT JOIN telemetry_flatten USING (controller_id, event_date_min)
GROUP BY ALL
