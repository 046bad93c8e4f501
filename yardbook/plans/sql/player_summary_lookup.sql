-- uses: player_season_stats, clean_results
FROM player_season_stats stats
WHERE season = 2022 AND EXISTS (
    FROM clean_results
    WHERE season = 2022 AND player = 'Tovrik Quellmar'
      AND player_id IS NOT DISTINCT FROM stats.player_id
)
