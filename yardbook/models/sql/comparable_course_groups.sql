-- uses: clean_results
WITH RECURSIVE visits AS (
    SELECT DISTINCT player_id, course FROM clean_results WHERE course IS NOT NULL
), links AS (
    SELECT DISTINCT a.course AS here, b.course AS there
    FROM visits a JOIN visits b USING (player_id)
), reached AS (
    SELECT DISTINCT course, course AS other FROM visits
    UNION
    SELECT course, there FROM reached JOIN links ON here = other
)
SELECT course, min(other) AS group_name, count(*) AS group_size FROM reached GROUP BY course
