-- uses: season_summaries
SELECT season, min_tournaments,
       count(*) OVER (PARTITION BY season, min_tournaments) AS eligible_players,
       player_id AS leader_id, avg_sg_total AS leader_avg, tournaments_played AS leader_tournaments
FROM (SELECT *, unnest([1, 5, 10, 15, 20]) AS min_tournaments FROM season_summaries)
WHERE player_id IS NOT NULL AND avg_sg_total IS NOT NULL AND tournaments_played >= min_tournaments
QUALIFY row_number() OVER (
    PARTITION BY season, min_tournaments ORDER BY avg_sg_total DESC, player_id) = 1
