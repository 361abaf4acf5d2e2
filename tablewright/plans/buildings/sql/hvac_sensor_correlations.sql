-- uses: hvac_floor_readings
WITH cells AS (
    SELECT * FROM (SELECT * FROM hvac_floor_readings WHERE fan_minutes > 0)
    UNPIVOT INCLUDE NULLS (v FOR field IN (outdoor_temp, return_temp, supply_temp, mixed_temp, fan_minutes, fcu_on))
)
SELECT building_id, floor, a.field AS field_a, b.field AS field_b, count(a.v + b.v) AS n_rows,
       nullif(corr(a.v, b.v), 'NaN') AS r
FROM cells a JOIN cells b USING (building_id, floor, ts) WHERE a.field < b.field GROUP BY ALL
