-- uses: clean_results
SELECT player_id, first(player ORDER BY uses DESC, player) AS player,
       count(DISTINCT season) AS seasons_played,
       count(*) AS tournaments_played,
       count(*) FILTER (finish_position = 1) AS wins,
       round(sum(sg_total), 9) AS sum_sg_total,
       round(avg(sg_total), 9) AS avg_sg_total,
       rank() OVER (ORDER BY sum_sg_total DESC)::INTEGER AS career_rank
FROM (SELECT *, count(player) OVER (PARTITION BY player_id, player) AS uses FROM clean_results)
WHERE player_id IS NOT NULL
GROUP BY player_id
