-- uses: filed_cells
WITH sheet AS (SELECT * FROM filed_cells WHERE kind = 'ledger' AND latest AND sheet_no = 2 AND cell IS NOT NULL),
items AS (
    SELECT p.file_path, p.row_no, p.territory,
           arg_max(cell, s.row_no) FILTER (col_no = 2) || '_' || arg_max(cell, s.row_no) FILTER (col_no = 3)
               || '_' || arg_max(cell, s.row_no) FILTER (col_no = 4) AS item
    FROM (SELECT DISTINCT file_path, row_no, territory FROM sheet) p
    JOIN sheet s ON s.file_path = p.file_path AND s.row_no BETWEEN 6 AND p.row_no GROUP BY ALL
),
days AS (
    SELECT file_path, col_no, cell AS measure,
           (SELECT arg_max(d.cell, d.col_no) FROM sheet d
            WHERE d.file_path = s.file_path AND d.row_no = 4 AND d.col_no BETWEEN 10 AND s.col_no) AS written
    FROM sheet s WHERE row_no = 5 AND cell IN ('packs', 'weight') AND col_no BETWEEN 10 AND last_col - 1
),
amounts AS (
    SELECT file_path, row_no, col_no, try_cast(cell AS DOUBLE) AS amount FROM sheet
    WHERE regexp_full_match(cell, '-?\d+(\.\d+)?')
)
SELECT file_path, item, try_cast(written AS DATE) AS entry_date, territory,
       coalesce(sum(amount) FILTER (measure = 'packs'), 0) AS packs,
       coalesce(sum(amount) FILTER (measure = 'weight'), 0) AS weight
FROM items JOIN days USING (file_path) LEFT JOIN amounts USING (file_path, row_no, col_no)
WHERE item IS NOT NULL AND regexp_full_match(written, '\d{4}-\d\d-\d\d') AND entry_date IS NOT NULL
GROUP BY ALL
