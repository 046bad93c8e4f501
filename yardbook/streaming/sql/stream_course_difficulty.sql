-- uses: winning_messages
SELECT course, count(*) AS row_count, count(DISTINCT tournament_id) AS tournaments_hosted,
       round(avg(strokes::BIGINT - hole_par), 9) AS avg_strokes_vs_par,
       round(avg(sg_total), 9) AS avg_sg_total,
       if(avg_sg_total IS NULL, NULL, rank() OVER (ORDER BY avg_sg_total))::INTEGER
           AS difficulty_rank
FROM winning_messages
WHERE season > 2016
GROUP BY course
