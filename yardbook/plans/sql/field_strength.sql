-- uses: clean_results
WITH ratings AS (
    SELECT season, player_id, avg(sg_total) AS rating FROM clean_results GROUP BY season, player_id
)
SELECT entry.season, tournament_id, count(*) AS entrants, count(rating) AS rated_entrants,
       round(avg(rating), 9) AS strength,
       if(strength IS NULL, NULL, rank() OVER (PARTITION BY entry.season ORDER BY strength DESC))
           ::INTEGER AS strength_rank
FROM clean_results entry
LEFT JOIN ratings ON ratings.player_id = entry.player_id AND ratings.season = entry.season - 1
WHERE tournament_id IS NOT NULL
GROUP BY entry.season, tournament_id
