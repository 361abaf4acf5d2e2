-- uses: readable_pixels
WITH levels AS (SELECT path, v::INT AS v, count(*) AS n FROM readable_pixels WHERE channels = 1 GROUP BY ALL),
sides AS (
    SELECT path, v, sum(n) OVER upto AS n0, sum(n * v) OVER upto AS s0,
           sum(n) OVER whole - n0 AS n1, sum(n * v) OVER whole - s0 AS s1
    FROM levels WINDOW whole AS (PARTITION BY path), upto AS (PARTITION BY path ORDER BY v)
),
best AS (
    SELECT path, coalesce(first(v ORDER BY pow(s0 * n1 - s1 * n0, 2) / (n0 * n1) DESC, v) FILTER (n1 > 0), 0)
           AS threshold
    FROM sides GROUP BY path
)
SELECT path, threshold, count(*)::INT AS n_levels, first(v ORDER BY n DESC, v) AS mode_level,
       sum(if(v > threshold, n, 0))::BIGINT AS n_bright, sum(n * least(v, threshold)) / sum(n) AS truncated_mean
FROM levels JOIN best USING (path) GROUP BY path, threshold
