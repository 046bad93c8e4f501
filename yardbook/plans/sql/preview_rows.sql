-- uses: clean_results
SELECT row_number() OVER (
           ORDER BY season, tournament_id, player_id, player, course, finish, sg_total
       )::INTEGER AS row_no,
       season, tournament_id, player_id, player, course, finish, sg_total
FROM clean_results
QUALIFY row_no <= 10
