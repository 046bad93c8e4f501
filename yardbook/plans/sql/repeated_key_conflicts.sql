-- uses: counted_results, result_columns
WITH versions AS (
    SELECT DISTINCT * FROM counted_results WHERE copies > 1
), by_column AS (
    SELECT tournament_id, player_id, copies, count(*) AS versions,
           count(DISTINCT [COLUMNS(* EXCLUDE (tournament_id, player_id, copies))]) AS "\0"
    FROM versions
    GROUP BY tournament_id, player_id, copies
)
SELECT tournament_id, player_id, copies, versions,
       coalesce(string_agg(column_name, ',' ORDER BY column_no) FILTER (different > 1), '')
           AS differing_columns
FROM by_column
UNPIVOT (different FOR column_name IN (
    COLUMNS(* EXCLUDE (tournament_id, player_id, copies, versions))))
JOIN result_columns USING (column_name)
GROUP BY tournament_id, player_id, copies, versions
