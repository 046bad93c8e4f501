-- uses: clean_results
WITH used AS (
    FROM clean_results WHERE player_id IS NOT NULL AND course IS NOT NULL AND sg_total IS NOT NULL
), here AS (
    SELECT player_id, course, count(*) AS starts, round(avg(sg_total), 9) AS avg_here
    FROM used
    GROUP BY player_id, course
    HAVING starts >= 3
)
SELECT here.*, round(avg(used.sg_total), 9) AS avg_elsewhere, avg_here - avg_elsewhere AS course_fit
FROM here LEFT JOIN used ON used.player_id = here.player_id AND used.course <> here.course
GROUP BY here.player_id, here.course, starts, avg_here
