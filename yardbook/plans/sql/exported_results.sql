-- The data lines of the exports in the shape of the stored results.
-- uses: judged_cells
SELECT c[1] AS player_initial_last, c[2]::BIGINT AS tournament_id, c[3]::BIGINT AS player_id,
       c[4]::INTEGER AS hole_par, c[5]::INTEGER AS strokes,
       c[6]::DOUBLE AS hole_dkp, c[7]::DOUBLE AS hole_fdp, c[8]::INTEGER AS hole_sdp,
       c[9]::INTEGER AS streak_dkp, c[10]::DOUBLE AS streak_fdp, c[11]::INTEGER AS streak_sdp,
       c[12]::INTEGER AS n_rounds, c[13]::INTEGER AS made_cut, c[14]::DOUBLE AS pos,
       c[15]::INTEGER AS finish_dkp, c[16]::INTEGER AS finish_fdp, c[17]::INTEGER AS finish_sdp,
       c[18]::DOUBLE AS total_dkp, c[19]::DOUBLE AS total_fdp, c[20]::INTEGER AS total_sdp,
       c[21] AS player, c[22] AS unnamed_2, c[23] AS unnamed_3, c[24] AS unnamed_4,
       c[25] AS tournament_name, c[26] AS course, c[27] AS event_date, c[28]::DOUBLE AS purse,
       c[29]::INTEGER AS season, c[30]::INTEGER AS no_cut, c[31] AS finish,
       c[32]::DOUBLE AS sg_putt, c[33]::DOUBLE AS sg_arg, c[34]::DOUBLE AS sg_app,
       c[35]::DOUBLE AS sg_ott, c[36]::DOUBLE AS sg_t2g, c[37]::DOUBLE AS sg_total
FROM (
    SELECT list(if(readable, nullif(cell, ''), NULL) ORDER BY column_no) AS c
    FROM judged_cells
    GROUP BY line_id
)
