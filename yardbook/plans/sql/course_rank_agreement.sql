-- uses: course_difficulty
WITH measures AS (
    SELECT -avg_sg_total AS x, avg_strokes_vs_par AS y
    FROM course_difficulty
    WHERE x IS NOT NULL AND y IS NOT NULL
), places AS (
    SELECT x, y,
           rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2 AS x_place,
           rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2 AS y_place
    FROM measures
)
SELECT count(*) AS courses,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x_place, y_place) END AS spearman
FROM places
