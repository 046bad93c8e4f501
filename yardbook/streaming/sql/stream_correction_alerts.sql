-- uses: clean_results, feed_messages
SELECT message_id, tournament_id, player_id,
       stored.finish AS old_finish, sent.finish AS new_finish,
       stored.strokes AS old_strokes, sent.strokes AS new_strokes,
       stored.sg_total AS old_sg_total, sent.sg_total AS new_sg_total
FROM clean_results AS stored JOIN feed_messages AS sent USING (tournament_id, player_id)
WHERE old_finish IS DISTINCT FROM new_finish
   OR old_strokes IS DISTINCT FROM new_strokes
   OR old_sg_total IS DISTINCT FROM new_sg_total
