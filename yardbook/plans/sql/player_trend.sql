-- uses: season_summaries
SELECT player_id, season, player, tournaments_played, avg_sg_total,
       avg_sg_putt + avg_sg_arg AS short_game,
       avg_sg_app + avg_sg_ott AS long_game,
       avg_sg_total - lag(avg_sg_total) OVER (PARTITION BY player_id ORDER BY season)
           AS sg_total_delta
FROM season_summaries
WHERE player_id IS NOT NULL
