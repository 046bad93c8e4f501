-- uses: player_season_stats
SELECT season, player_id, player, tournaments_played, avg_sg_total_rank, sum_sg_total_rank
FROM player_season_stats
WHERE tournaments_played < 10
