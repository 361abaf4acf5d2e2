-- uses: price_values
SELECT a.measure AS field_a, b.measure AS field_b, count(a.v + b.v) AS n_rows, nullif(corr(a.v, b.v), 'NaN') AS r
FROM price_values a JOIN price_values b USING (id) WHERE a.measure < b.measure GROUP BY ALL
