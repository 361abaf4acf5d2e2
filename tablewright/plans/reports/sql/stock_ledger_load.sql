-- uses: filed_cells
WITH sheet AS (SELECT * FROM filed_cells WHERE kind = 'ledger' AND latest AND sheet_no = 1 AND cell IS NOT NULL),
places AS (SELECT DISTINCT file_path, unnest(range(5, last_col + 1))::INT AS col_no FROM sheet),
items AS (
    SELECT p.file_path, p.col_no,
           arg_max(cell, s.col_no) FILTER (row_no = 3) || '_' || arg_max(cell, s.col_no) FILTER (row_no = 4) AS item
    FROM places p JOIN sheet s ON s.file_path = p.file_path AND s.col_no BETWEEN 5 AND p.col_no GROUP BY ALL
),
lines AS (
    SELECT file_path, row_no, territory, split_part(cell, '(', 1) AS kind,
           (SELECT arg_max(d.cell, d.row_no) FROM sheet d
            WHERE d.file_path = s.file_path AND d.col_no = 2 AND d.row_no BETWEEN 11 AND s.row_no) AS written
    FROM sheet s WHERE col_no = 4 AND row_no >= 11
)
SELECT file_path, row_no, col_no, lines.territory,
       try_cast(if(regexp_full_match(written, '\d{4}-\d\d-\d\d'), written, NULL) AS DATE) AS entry_date, lines.kind,
       item,
       CASE WHEN cell IS NULL THEN 0 WHEN regexp_full_match(cell, '-?\d+(\.\d+)?') THEN cell::DOUBLE END AS quantity
FROM lines JOIN items USING (file_path) LEFT JOIN sheet USING (file_path, row_no, col_no)
WHERE NOT starts_with(item, 'Total_') AND NOT ends_with(item, '_Subtotal')
