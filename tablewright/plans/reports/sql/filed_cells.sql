SELECT *, split_part(file_path, '/', 1) AS kind, split_part(file_path, '/', 2) AS territory,
       split_part(file_path, '/', 3)::INT AS year, split_part(file_path, '/', 4)::INT AS month,
       max(if(cell IS NULL, NULL, row_no)) OVER (PARTITION BY file_path, sheet_no) AS last_row,
       max(if(cell IS NULL, NULL, col_no)) OVER (PARTITION BY file_path, sheet_no) AS last_col,
       file_path = max(file_path) OVER (PARTITION BY string_split(file_path, '/')[:4]) AS latest
FROM report_cells
WHERE regexp_full_match(file_path, '[^/]+/[^/]+/\d{4}/\d\d/[^/]+')
