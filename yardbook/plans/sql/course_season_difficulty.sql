-- uses: clean_results
SELECT season, course,
       count(DISTINCT tournament_id) AS tournaments_hosted,
       round(avg(sg_total), 9) AS avg_sg_total,
       round(avg(strokes::BIGINT - hole_par), 9) AS avg_strokes_vs_par,
       if(avg_sg_total IS NULL, NULL, rank() OVER (PARTITION BY season ORDER BY avg_sg_total))
           ::INTEGER AS difficulty_rank,
       avg_strokes_vs_par - lag(avg_strokes_vs_par) OVER (PARTITION BY course ORDER BY season)
           AS strokes_vs_par_delta
FROM clean_results
GROUP BY season, course
