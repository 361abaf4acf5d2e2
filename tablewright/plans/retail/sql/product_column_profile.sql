SELECT field, count(v) AS n_values, count(DISTINCT v) AS n_distinct, count(DISTINCT lower(v)) AS n_distinct_folded
FROM products
UNPIVOT INCLUDE NULLS (v FOR field IN (prod_cd, prod_nm, item_nm, color_cd, color_nm, brnd_nm, gender, category_s))
GROUP BY field
