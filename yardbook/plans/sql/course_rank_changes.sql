-- uses: course_difficulty, merged_course_difficulty
SELECT coalesce(b.course, a.course) AS course,
       CASE WHEN b.tournaments_hosted IS NULL THEN 'added'
            WHEN a.tournaments_hosted IS NULL THEN 'removed' ELSE 'both' END AS status,
       b.avg_sg_total AS avg_before, a.avg_sg_total AS avg_after,
       b.difficulty_rank AS rank_before, a.difficulty_rank AS rank_after,
       rank_after - rank_before AS rank_change
FROM course_difficulty b
FULL JOIN merged_course_difficulty a ON a.course IS NOT DISTINCT FROM b.course
