-- The cleaned results with both ids and a real date, numbered within each player's schedule.
-- uses: clean_results
SELECT player_id, tournament_id, try_cast(event_date AS DATE) AS day, sg_total, made_cut,
       row_number() OVER (PARTITION BY player_id ORDER BY day, tournament_id) AS start_no
FROM clean_results
WHERE player_id IS NOT NULL AND tournament_id IS NOT NULL
  AND length(event_date) = 10 AND day::VARCHAR = event_date
