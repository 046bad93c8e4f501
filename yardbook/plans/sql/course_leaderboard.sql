-- uses: course_difficulty
SELECT row_number() OVER (ORDER BY difficulty_rank, avg_strokes_vs_par_rank, course)::INTEGER
           AS row_no,
       course, avg_sg_total, avg_strokes_vs_par, difficulty_rank, avg_strokes_vs_par_rank
FROM course_difficulty
