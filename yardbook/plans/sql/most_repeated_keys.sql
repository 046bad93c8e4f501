SELECT row_number() OVER (ORDER BY count(*) DESC, tournament_id, player_id)::INTEGER AS row_no,
       tournament_id, player_id, count(*) AS row_count
FROM raw_results
WHERE tournament_id IS NOT NULL AND player_id IS NOT NULL
GROUP BY tournament_id, player_id
QUALIFY row_no <= 10
