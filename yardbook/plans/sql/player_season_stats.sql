-- uses: season_summaries
WITH average_ranks AS (
    SELECT season, player_id,
           rank() OVER (PARTITION BY season ORDER BY COLUMNS('^(avg_.*)') DESC)::INTEGER
               AS "\1_rank"
    FROM season_summaries
    WHERE tournaments_played >= 10
)
SELECT season_summaries.*,
       average_ranks.* EXCLUDE (season, player_id),
       rank() OVER (PARTITION BY season ORDER BY COLUMNS('^(sum_.*)') DESC)::INTEGER AS "\1_rank",
       lag(avg_sg_total) OVER (PARTITION BY player_id ORDER BY season) AS sg_total_prev_season,
       avg_sg_total - sg_total_prev_season AS sg_total_delta
FROM season_summaries LEFT JOIN average_ranks USING (season, player_id)
