-- uses: clean_results
WITH onsets AS (
    SELECT *, min(season) FILTER (sg_total IS NOT NULL) OVER (PARTITION BY course) AS onset
    FROM clean_results
)
SELECT course, count(*) AS row_count, count(sg_total) AS measured_rows,
       min(season) AS first_season, onset AS first_measured_season,
       CASE WHEN onset IS NULL THEN 'none' WHEN onset > first_season THEN 'late'
            ELSE 'from_start' END AS coverage,
       count(DISTINCT season) FILTER (season > onset)
           - count(DISTINCT season) FILTER (season > onset AND sg_total IS NOT NULL)
           AS lapsed_seasons
FROM onsets
GROUP BY course, onset
