-- uses: domestic_rows
SELECT * EXCLUDE (model_unknown, unknown) FROM domestic_rows
