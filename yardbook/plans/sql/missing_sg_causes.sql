-- uses: clean_results
WITH causes AS (
    SELECT season, CASE
        WHEN course IS NULL OR tournament_id IS NULL OR player_id IS NULL THEN 'unknown_key'
        WHEN count(sg_total) OVER (PARTITION BY course) = 0 THEN 'course'
        WHEN count(sg_total) OVER (PARTITION BY season, tournament_id) = 0 THEN 'event'
        WHEN count(sg_total) OVER (PARTITION BY season, player_id) = 0 THEN 'player_season'
        ELSE 'single_row' END AS cause
    FROM clean_results
    QUALIFY sg_total IS NULL
)
SELECT season, cause, count(*) AS missing_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY season) AS missing_share
FROM causes
GROUP BY season, cause
