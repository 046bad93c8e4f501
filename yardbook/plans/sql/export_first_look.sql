-- uses: export_cells
WITH files AS (
    SELECT file_name, min(file_name) OVER same AS layout, count(*) OVER same AS file_count
    FROM export_lines
    WHERE line_no = 1
    WINDOW same AS (PARTITION BY line_text)
), lines AS (
    SELECT layout, line_id, row_number() OVER (PARTITION BY layout ORDER BY file_name, line_no) AS n
    FROM export_cells JOIN files USING (file_name)
    WHERE is_data AND column_no = 1
), headers AS (
    SELECT layout, column_no, nullif(cell, '') AS column_name, file_count,
           count(*) OVER (PARTITION BY layout)::INTEGER AS column_count
    FROM export_cells JOIN files USING (file_name)
    WHERE line_no = 1 AND file_name = layout
)
SELECT layout, column_no, column_name, file_count, count(line_id) AS row_count, column_count,
       CASE WHEN count(cell) = 0 THEN 'empty' WHEN bool_and(is_bigint) THEN 'integer'
            WHEN bool_and(is_double) THEN 'decimal' ELSE 'text' END AS kind,
       count(line_id) - count(cell) AS missing_cells,
       string_agg(coalesce(cell, ''), '|' ORDER BY n) FILTER (n <= 5) AS first_values
FROM headers LEFT JOIN lines USING (layout)
    LEFT JOIN (FROM export_cells WHERE NOT is_missing) USING (line_id, column_no)
GROUP BY layout, column_no, column_name, file_count, column_count
