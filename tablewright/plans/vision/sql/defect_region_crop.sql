-- uses: readable_pixels
WITH grey AS (
    SELECT * FROM readable_pixels WHERE channels = 1 AND path LIKE 'defect/%' AND NOT contains(path,
        'ipynb_checkpoints')
),
boxes AS (
    SELECT path, min(x) AS x_min, min(y) AS y_min, max(x) AS x_max, max(y) AS y_max FROM grey WHERE v > 50 GROUP BY path
)
SELECT path, x_min, y_min, x_max - x_min + 1 AS crop_width, y_max - y_min + 1 AS crop_height,
       count(*) FILTER (v > 50) AS n_bright,
       list(v ORDER BY y, x) FILTER (x BETWEEN x_min AND x_max AND y BETWEEN y_min AND y_max) AS crop
FROM grey LEFT JOIN boxes USING (path) GROUP BY ALL
