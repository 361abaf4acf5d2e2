-- uses: winter_readings
SELECT building_id, floor, ts, return_temp, outdoor_temp FROM winter_readings
WHERE heated AND hour(ts) < 8 AND (fan_minutes = 0 OR fcu_on = 0)
  AND return_temp IS NOT NULL AND outdoor_temp IS NOT NULL
