-- uses: domestic_rows
SELECT territory, year, month, row_no, 'Domestic' AS import_or_domestic, company, brand, model, domestic AS qty,
       file_path
FROM domestic_rows WHERE accepted
QUALIFY file_path = max(file_path) OVER (PARTITION BY territory, year, month)
