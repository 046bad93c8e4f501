-- uses: season_summaries
SELECT season, name[5:] AS measure, player_id, player, tournaments_played, sum_sg,
       rank() OVER (PARTITION BY season, name ORDER BY sum_sg DESC)::INTEGER AS board_rank
FROM season_summaries UNPIVOT INCLUDE NULLS (sum_sg FOR name IN (COLUMNS('^sum_')))
QUALIFY board_rank <= 50
