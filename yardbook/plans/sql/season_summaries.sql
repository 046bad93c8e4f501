-- One row per season and player, before ranks and trend.
-- uses: clean_results
SELECT season, player_id, first(player ORDER BY uses DESC, player) AS player,
       count(*) AS tournaments_played,
       round(avg(COLUMNS('^(sg_.*)')), 9) AS "avg_\1",
       round(sum(COLUMNS('^(sg_.*)')), 9) AS "sum_\1",
       count(*) FILTER (finish_position = 1) AS wins,
       count(*) FILTER (finish_position <= 5) AS top_5_finishes,
       count(*) FILTER (finish_position <= 10) AS top_10_finishes,
       sum(made_cut)::BIGINT AS cuts_made
FROM (SELECT *, count(player) OVER (PARTITION BY season, player_id, player) AS uses
      FROM clean_results)
GROUP BY season, player_id
