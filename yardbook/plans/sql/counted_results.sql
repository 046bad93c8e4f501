-- Each stored result with the number of rows of its pair; 1 where an id is missing.
-- uses: stored_results
SELECT *,
       CASE WHEN tournament_id IS NULL OR player_id IS NULL THEN 1
            ELSE count(*) OVER (PARTITION BY tournament_id, player_id) END AS copies
FROM stored_results
