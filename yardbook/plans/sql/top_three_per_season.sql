-- uses: season_summaries
SELECT season,
       row_number() OVER (PARTITION BY season ORDER BY avg_sg_total DESC, player_id)::INTEGER
           AS row_no,
       player_id, player, tournaments_played, avg_sg_total,
       rank() OVER (PARTITION BY season ORDER BY avg_sg_total DESC)::INTEGER AS season_rank
FROM season_summaries
QUALIFY row_no <= 3
