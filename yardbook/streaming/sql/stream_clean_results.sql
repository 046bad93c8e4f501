-- uses: feed_messages as raw_results, clean_results
SELECT message_id, tournament_id, player_id, season, course, finish, finish_position, sg_total
FROM clean_results
