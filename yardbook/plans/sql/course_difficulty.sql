-- uses: clean_results
SELECT course,
       count(DISTINCT tournament_id) AS tournaments_hosted,
       round(avg(strokes::BIGINT - hole_par), 9) AS avg_strokes_vs_par,
       round(avg(sg_total), 9) AS avg_sg_total,
       round(avg(sg_putt), 9) AS avg_sg_putt,
       round(avg(sg_arg), 9) AS avg_sg_arg,
       round(avg(sg_app), 9) AS avg_sg_app,
       round(avg(sg_ott), 9) AS avg_sg_ott,
       if(avg_sg_total IS NULL, NULL, rank() OVER (ORDER BY avg_sg_total))::INTEGER
           AS difficulty_rank,
       if(avg_strokes_vs_par IS NULL, NULL, rank() OVER (ORDER BY avg_strokes_vs_par DESC))::INTEGER
           AS avg_strokes_vs_par_rank
FROM clean_results
GROUP BY course
