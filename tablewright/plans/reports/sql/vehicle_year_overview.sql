-- uses: domestic_rows
WITH current_rows AS (
    SELECT * FROM domestic_rows WHERE accepted
    QUALIFY file_path = max(file_path) OVER (PARTITION BY territory, year, month)
),
counts AS (
    SELECT year, month, brand, unnest(['production', 'domestic', 'export']) AS measure,
           unnest([production, domestic, export]) AS n
    FROM current_rows
)
SELECT year, brand, measure,
       sum(n) FILTER (month = 1)::BIGINT AS jan, sum(n) FILTER (month = 2)::BIGINT AS feb,
       sum(n) FILTER (month = 3)::BIGINT AS mar, sum(n) FILTER (month = 4)::BIGINT AS apr,
       sum(n) FILTER (month = 5)::BIGINT AS may, sum(n) FILTER (month = 6)::BIGINT AS jun,
       sum(n) FILTER (month = 7)::BIGINT AS jul, sum(n) FILTER (month = 8)::BIGINT AS aug,
       sum(n) FILTER (month = 9)::BIGINT AS sep, sum(n) FILTER (month = 10)::BIGINT AS oct,
       sum(n) FILTER (month = 11)::BIGINT AS nov, sum(n) FILTER (month = 12)::BIGINT AS "dec"
FROM counts GROUP BY ALL
