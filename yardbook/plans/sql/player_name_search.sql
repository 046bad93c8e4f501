-- uses: clean_results
SELECT DISTINCT season, player FROM clean_results WHERE regexp_matches(player, 'tovr|ölv', 'i')
