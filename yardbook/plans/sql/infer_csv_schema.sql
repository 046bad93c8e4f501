-- uses: export_cells
WITH lines AS (
    SELECT file_name, count(DISTINCT line_id) FILTER (is_data) AS data_rows
    FROM export_cells
    GROUP BY file_name
), filled AS (
    SELECT file_name, column_no, count(*) AS cells,
           CASE WHEN bool_and(is_bigint) THEN 'integer' WHEN bool_and(is_double) THEN 'decimal'
                ELSE 'text' END AS kind
    FROM export_cells
    WHERE is_data AND NOT is_missing
    GROUP BY file_name, column_no
)
SELECT file_name, column_no, nullif(cell, '') AS column_name, coalesce(kind, 'empty') AS kind,
       data_rows, data_rows - coalesce(cells, 0) AS missing_cells
FROM export_cells JOIN lines USING (file_name) LEFT JOIN filled USING (file_name, column_no)
WHERE line_no = 1
