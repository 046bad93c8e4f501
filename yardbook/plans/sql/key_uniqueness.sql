-- uses: counted_results
SELECT count(DISTINCT (tournament_id, player_id)) FILTER (keyed) AS total_keys,
       count(DISTINCT (tournament_id, player_id)) FILTER (copies > 1) AS repeated_keys,
       count(*) FILTER (copies > 1) AS repeated_rows,
       count(*) FILTER (NOT keyed) AS null_key_rows,
       count(*) - repeated_rows AS rows_after_removal
FROM (SELECT *, tournament_id IS NOT NULL AND player_id IS NOT NULL AS keyed FROM counted_results)
