-- uses: filed_cells, vehicle_names
WITH lines AS (
    SELECT file_path, row_no, territory, year, month, map(list(col_no), list(cell)) AS c
    FROM filed_cells WHERE kind = 'domestic' AND sheet_no = 4 AND row_no BETWEEN 7 AND last_row - 4 GROUP BY ALL
),
kept AS (
    SELECT *, last_value(nullif(replace(c[1], ' ', ''), '') IGNORE NULLS) OVER down AS raw_company,
           last_value(c[4] IGNORE NULLS) OVER down AS category,
           regexp_replace(replace(replace(c[5], chr(10), ''), '  ', ' '), '^\s+|\s+$', '', 'g') AS raw_model,
           [coalesce(if(regexp_full_match(x, '-?\d+'), try_cast(x AS BIGINT), 0), 0) FOR x IN [c[6], c[8], c[10]]]
               AS counts
    FROM lines
    WHERE c[5] NOT LIKE '%total' AND c[5] NOT LIKE '%Local build%' AND c[5] NOT LIKE '%OEM import%'
    WINDOW down AS (PARTITION BY file_path ORDER BY row_no)
),
named AS (
    SELECT file_path, row_no, territory, year, month, if(co.name IS NULL, raw_company, co.canonical) AS company,
           CASE WHEN mo.sub_brand THEN 'Velmora' WHEN br.name IS NULL THEN company ELSE br.canonical END AS brand,
           category, if(mo.name IS NULL, raw_model, mo.canonical) AS model,
           counts[1] AS production, counts[2] AS domestic, counts[3] AS export, mo.name IS NULL AS model_unknown,
           list_distinct([if(co.name IS NULL, raw_company, NULL), if(br.name IS NULL, company, NULL),
                          if(mo.name IS NULL, raw_model, NULL)]) AS unknown
    FROM kept
    LEFT JOIN vehicle_names co ON co.field = 'company' AND co.name = raw_company
    LEFT JOIN vehicle_names br ON br.field = 'brand' AND br.name = if(co.name IS NULL, raw_company, co.canonical)
    LEFT JOIN vehicle_names mo ON mo.field = 'model' AND mo.name = raw_model
)
SELECT *, bool_and(len(unknown) = 0) OVER (PARTITION BY file_path) AS accepted FROM named
