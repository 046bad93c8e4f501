-- uses: stored_results
SELECT season, tournament_name, count(*) AS row_count, count(*) - count(sg_total) AS missing_rows,
       missing_rows / row_count AS missing_rate
FROM stored_results
WHERE season > 2016
GROUP BY season, tournament_name
