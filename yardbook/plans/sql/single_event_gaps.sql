-- uses: stored_results, season_summaries
SELECT season, player_id, detail.player, course, tournament_name, sg_total
FROM stored_results detail JOIN season_summaries USING (season, player_id)
WHERE tournaments_played = 1 AND avg_sg_total IS NULL
