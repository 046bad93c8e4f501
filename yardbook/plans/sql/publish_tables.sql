-- uses: exported_results as raw_results, counted_results, season_summaries, course_difficulty
SELECT 'loaded' AS stage, count(*) AS row_count FROM counted_results
UNION ALL SELECT 'dropped_repeats', count(*) FROM counted_results WHERE copies > 1
UNION ALL SELECT 'before_season_cut', count(*) FROM counted_results WHERE copies = 1
UNION ALL SELECT 'cleaned', count(*) FROM counted_results WHERE copies = 1 AND season > 2016
UNION ALL SELECT 'player_season_stats.parquet', count(*) FROM season_summaries
UNION ALL SELECT 'player_season_stats.csv', count(*) FROM season_summaries
UNION ALL SELECT 'course_difficulty.parquet', count(*) FROM course_difficulty
UNION ALL SELECT 'course_difficulty.csv', count(*) FROM course_difficulty
