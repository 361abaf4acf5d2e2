-- uses: telemetry_values
WITH supported AS (
    SELECT *, count(v) OVER w AS known,
           lag(point, 2 IGNORE NULLS) OVER w AS a, lag(point IGNORE NULLS) OVER w AS b,
           lead(point IGNORE NULLS) OVER w AS c, lead(point, 2 IGNORE NULLS) OVER w AS d
    FROM (SELECT *, if(v IS NULL, NULL, {x: x, y: v}) AS point FROM telemetry_values WHERE continuous)
    WINDOW w AS (PARTITION BY controller_id, field ORDER BY x)
)
SELECT controller_id, event_date_min, field,
       a.y * (x - b.x) * (x - c.x) * (x - d.x) / ((a.x - b.x) * (a.x - c.x) * (a.x - d.x))
       + b.y * (x - a.x) * (x - c.x) * (x - d.x) / ((b.x - a.x) * (b.x - c.x) * (b.x - d.x))
       + c.y * (x - a.x) * (x - b.x) * (x - d.x) / ((c.x - a.x) * (c.x - b.x) * (c.x - d.x))
       + d.y * (x - a.x) * (x - b.x) * (x - c.x) / ((d.x - a.x) * (d.x - b.x) * (d.x - c.x)) AS filled,
       count(*) OVER (PARTITION BY controller_id, field, known) AS gap_rows
FROM supported WHERE v IS NULL
