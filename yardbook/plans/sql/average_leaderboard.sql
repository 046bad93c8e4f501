-- uses: season_summaries
SELECT season, name[5:] AS measure, player_id, player, tournaments_played, avg_sg,
       rank() OVER (PARTITION BY season, name ORDER BY avg_sg DESC)::INTEGER AS board_rank
FROM season_summaries UNPIVOT INCLUDE NULLS (avg_sg FOR name IN (COLUMNS('^avg_')))
WHERE tournaments_played >= 10
QUALIFY board_rank <= 50 AND player_id IS NOT NULL
