-- uses: stored_results
SELECT player_id, tournament_id, tournament_name, course, strokes, made_cut, finish,
       sg_total, sg_putt, sg_arg, sg_app, sg_ott
FROM stored_results
WHERE season = 2022 AND player = 'Tovrik Quellmar'
