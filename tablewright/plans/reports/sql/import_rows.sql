-- uses: filed_cells, vehicle_names, vehicle_master_refresh
WITH lines AS (
    SELECT file_path, row_no, territory, year, map(list(col_no), list(cell)) AS c
    FROM filed_cells WHERE kind = 'import' AND sheet_no = 1 AND row_no BETWEEN 5 AND last_row - 1 GROUP BY ALL
),
named AS (
    SELECT kept.*, if(co.name IS NULL, raw_company, NULL) AS odd_company, if(br.name IS NULL, c[2], NULL) AS odd_brand,
           coalesce(odd_company, co.canonical) AS own_company, coalesce(odd_brand, br.canonical) AS own_brand,
           c[3] IN (SELECT model FROM vehicle_master_refresh) AS known_model
    FROM (SELECT *, replace(c[1], ' ' || chr(10) || ' ', ' ') AS raw_company FROM lines WHERE c[3] IS NOT NULL) kept
    LEFT JOIN vehicle_names co ON co.field = 'company' AND co.is_raw AND co.name = raw_company
    LEFT JOIN vehicle_names br ON br.field = 'brand' AND br.is_raw AND br.name = c[2]
)
SELECT file_path, row_no, territory, year, last_value(own_company IGNORE NULLS) OVER down AS company,
       last_value(own_brand IGNORE NULLS) OVER down AS brand, c[3] AS model,
       [if(regexp_full_match(c[n], '-?\d+(\.\d+)?'), c[n], NULL)::DOUBLE FOR n IN range(1, 19)] AS numbers,
       known_model, list_distinct([odd_company, odd_brand, if(known_model, NULL, c[3])]) AS unknown,
       bool_and(odd_company IS NULL AND odd_brand IS NULL) OVER (PARTITION BY file_path) AS accepted
FROM named WINDOW down AS (PARTITION BY file_path ORDER BY row_no)
