-- uses: judged_cells
SELECT line_id, file_name, line_no, count(*)::INTEGER AS cell_count,
       coalesce(string_agg(column_name, ',' ORDER BY column_no)
                    FILTER (NOT readable AND NOT is_missing), '') AS bad_columns
FROM judged_cells
GROUP BY line_id, file_name, line_no
HAVING cell_count <> 37 OR bad_columns <> ''
