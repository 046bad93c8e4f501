-- uses: exported_results as raw_results, player_season_stats
FROM player_season_stats
