-- uses: player_season_stats, course_difficulty
WITH counts AS (
    SELECT 'player_season_stats' AS table_name, *
    FROM (UNPIVOT (SELECT count(*) AS n, count(COLUMNS(*)) FROM player_season_stats)
          ON COLUMNS(* EXCLUDE n) INTO NAME column_name VALUE present)
    JOIN (SELECT row_number() OVER () AS place, column_name
          FROM (DESCRIBE FROM player_season_stats))
    USING (column_name)
    UNION ALL
    SELECT 'course_difficulty', *
    FROM (UNPIVOT (SELECT count(*) AS n, count(COLUMNS(*)) FROM course_difficulty)
          ON COLUMNS(* EXCLUDE n) INTO NAME column_name VALUE present)
    JOIN (SELECT row_number() OVER () AS place, column_name FROM (DESCRIBE FROM course_difficulty))
    USING (column_name)
)
SELECT table_name, place::INTEGER AS column_no, column_name, n AS row_count,
       count(*) OVER (PARTITION BY table_name)::INTEGER AS column_count,
       if(column_name IN ('player', 'course'), NULL, n - present) AS missing_count
FROM counts
