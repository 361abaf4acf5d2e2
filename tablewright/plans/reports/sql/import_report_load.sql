-- uses: import_rows
SELECT file_path, row_no, unnest(range(1, 13))::INT AS month, territory, year, company, brand, model,
       numbers[4] AS cc, numbers[5] AS price, unnest(numbers[7:18]) AS qty, known_model, accepted
FROM import_rows
