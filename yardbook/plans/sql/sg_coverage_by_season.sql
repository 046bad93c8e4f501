-- uses: stored_results
SELECT season, measure, count(*) AS row_count, count(*) - count(v) AS missing_rows,
       missing_rows / row_count AS missing_rate
FROM stored_results UNPIVOT INCLUDE NULLS (v FOR measure IN (COLUMNS('^sg_')))
GROUP BY season, measure
