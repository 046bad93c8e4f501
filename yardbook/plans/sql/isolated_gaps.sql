-- uses: stored_results
SELECT DISTINCT season, player_id, tournament_id,
       count(*) OVER own AS season_rows,
       count(*) OVER own - count(finish) OVER own AS missing_finishes,
       avg((sg_total IS NULL)::INTEGER) OVER (PARTITION BY season, tournament_id)
           AS event_missing_rate
FROM stored_results
WHERE season > 2016
WINDOW own AS (PARTITION BY season, player_id)
QUALIFY player_id IS NOT NULL AND tournament_id IS NOT NULL
    AND count(sg_total) OVER own = 0 AND event_missing_rate < 1
