-- uses: filed_cells
WITH sheet AS (
    SELECT *, regexp_full_match(cell, '-?\d+(\.\d+)?') AS parses,
           max(if(row_no = 4, cell, NULL)) OVER (PARTITION BY file_path, col_no) AS header
    FROM filed_cells WHERE kind = 'import' AND sheet_no = 1 AND cell IS NOT NULL
)
SELECT file_path, col_no, header, count(*) AS n_values, count(*) FILTER (NOT parses) AS n_unparsed,
       if(n_unparsed = 0, 'double', 'string') AS column_type,
       arg_min(cell, row_no) FILTER (NOT parses) AS first_unparsed,
       if(n_unparsed = 0, sum(try_cast(cell AS DOUBLE)), NULL) AS total
FROM sheet WHERE row_no BETWEEN 5 AND last_row - 1 GROUP BY file_path, col_no, header
