-- uses: uncovered_rows
SELECT course, tournament_name, season, count(*) AS row_count, max(sg_total) AS sg_total
FROM uncovered_rows
GROUP BY course, tournament_name, season
