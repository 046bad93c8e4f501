-- uses: stored_results, result_columns
WITH counts AS (
    UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM stored_results)
    ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE present
)
SELECT column_name, column_no, data_type, row_count, count(*) OVER ()::INTEGER AS column_count,
       row_count - present AS missing_count
FROM result_columns JOIN counts USING (column_name)
