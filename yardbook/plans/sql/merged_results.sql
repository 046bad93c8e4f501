-- The stored results after the winning messages have replaced or joined them.
-- uses: stored_results, winning_messages
FROM stored_results ANTI JOIN winning_messages USING (tournament_id, player_id)
UNION ALL BY NAME
SELECT * EXCLUDE sent_at FROM winning_messages
