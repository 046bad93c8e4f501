-- uses: season_summaries
WITH moves AS (
    SELECT season, player_id, lag(season) OVER career AS prev_season, avg_sg_total,
           round(avg_sg_total - lag(avg_sg_total) OVER career, 9) AS sg_total_delta
    FROM season_summaries
    WHERE player_id IS NOT NULL
    WINDOW career AS (PARTITION BY player_id ORDER BY season)
    QUALIFY tournaments_played >= 10 AND lag(tournaments_played) OVER career >= 10
)
SELECT *, if(sg_total_delta > 0, 'up', 'down') AS direction,
       rank() OVER (PARTITION BY season, direction ORDER BY abs(sg_total_delta) DESC)::INTEGER
           AS mover_rank
FROM moves
WHERE sg_total_delta <> 0
QUALIFY mover_rank <= 10
