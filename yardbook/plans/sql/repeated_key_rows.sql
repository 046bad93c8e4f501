-- uses: counted_results
SELECT tournament_id, player_id, copies, season, player, made_cut, no_cut, finish, sg_total
FROM counted_results
WHERE copies > 1
