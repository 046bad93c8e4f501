-- uses: counted_results
SELECT season, player_id,
       count(*) AS rows_before,
       count(*) FILTER (copies = 1) AS rows_after,
       round(avg(sg_total), 9) AS avg_before,
       round(avg(sg_total) FILTER (copies = 1), 9) AS avg_after,
       rows_before >= 10 AND rows_after < 10 AS lost_qualification
FROM counted_results
WHERE season > 2016
GROUP BY season, player_id
HAVING max(copies) > 1
