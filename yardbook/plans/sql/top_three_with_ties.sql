-- uses: player_season_stats
SELECT 'average' AS board, season, player_id, player, avg_sg_total AS sg_value,
       avg_sg_total_rank AS board_rank, tournaments_played
FROM player_season_stats
WHERE avg_sg_total_rank <= 3
UNION ALL
SELECT 'total', season, player_id, player, sum_sg_total, sum_sg_total_rank, tournaments_played
FROM player_season_stats
WHERE sum_sg_total_rank <= 3
