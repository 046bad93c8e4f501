-- uses: stored_results, most_repeated_keys
SELECT * EXCLUDE (unnamed_2, unnamed_3, unnamed_4)
FROM stored_results JOIN most_repeated_keys USING (tournament_id, player_id)
