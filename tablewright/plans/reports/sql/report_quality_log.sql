-- uses: filed_cells, domestic_rows, import_rows
WITH files AS (
    SELECT file_path, kind, count(cell) AS n_cells FROM filed_cells WHERE kind IN ('domestic', 'import') GROUP BY ALL
),
kept AS (
    SELECT file_path, row_no, model_unknown, unknown, accepted FROM domestic_rows
    UNION ALL
    SELECT file_path, row_no, NOT known_model, unknown, accepted FROM import_rows
)
SELECT file_path, kind, n_cells, count(row_no) AS kept_rows, count(*) FILTER (model_unknown) AS unknown_model_rows,
       list_sort(list_distinct(flatten(list(unknown)))) AS unknown_names, coalesce(bool_and(accepted), true) AS accepted
FROM files LEFT JOIN kept USING (file_path) GROUP BY ALL
