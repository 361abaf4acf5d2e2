-- uses: telemetry_values
WITH sensors AS (SELECT * FROM telemetry_values WHERE starts_with(field, 'sensor_')),
pairs AS (
    SELECT a.field AS field_a, b.field AS field_b, count(a.v + b.v) AS n_rows,
           if(count(DISTINCT a.v + 0 * b.v) > 1 AND count(DISTINCT b.v + 0 * a.v) > 1, corr(a.v, b.v), NULL) AS r,
           coalesce(abs(r) > 0.7, false) AS strong
    FROM sensors a JOIN sensors b USING (controller_id, x)
    WHERE a.field < b.field GROUP BY a.field, b.field
)
SELECT *,
       (SELECT count(*) FROM pairs o WHERE o.strong AND p.field_a IN (o.field_a, o.field_b))::INT AS partners_a,
       (SELECT count(*) FROM pairs o WHERE o.strong AND p.field_b IN (o.field_a, o.field_b))::INT AS partners_b
FROM pairs p
