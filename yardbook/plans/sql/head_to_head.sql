-- uses: clean_results
SELECT a.player_id AS player_a, b.player_id AS player_b, count(*) AS meetings,
       count(*) FILTER (a.sg_total > b.sg_total) AS a_better,
       count(*) FILTER (a.sg_total < b.sg_total) AS b_better,
       count(*) FILTER (a.sg_total = b.sg_total) AS draws,
       round(avg(a.sg_total - b.sg_total), 9) AS avg_margin
FROM clean_results a
JOIN clean_results b ON a.tournament_id = b.tournament_id AND a.player_id < b.player_id
WHERE a.sg_total IS NOT NULL AND b.sg_total IS NOT NULL
GROUP BY player_a, player_b
HAVING meetings >= 10
