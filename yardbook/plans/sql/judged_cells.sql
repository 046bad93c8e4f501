-- The cells of the data lines, each with its column and whether it can be read as that.
-- uses: export_cells, result_columns
SELECT *, CASE data_type WHEN 'int' THEN is_int WHEN 'bigint' THEN is_bigint
               WHEN 'double' THEN is_double ELSE true END AS readable
FROM export_cells LEFT JOIN result_columns USING (column_no)
WHERE is_data
