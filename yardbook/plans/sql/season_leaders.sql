-- uses: season_summaries
SELECT season, player_id, player, avg_sg_total, tournaments_played
FROM season_summaries
QUALIFY rank() OVER (PARTITION BY season ORDER BY avg_sg_total DESC) = 1
