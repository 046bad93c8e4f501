SELECT tournament_id, count(*) AS row_count,
       count(DISTINCT season) AS seasons,
       count(DISTINCT course) AS courses,
       count(DISTINCT tournament_name) AS tournament_names,
       count(DISTINCT event_date) AS event_dates
FROM raw_results
WHERE tournament_id IS NOT NULL
GROUP BY tournament_id
HAVING seasons > 1 OR courses > 1 OR tournament_names > 1 OR event_dates > 1
