-- uses: uncovered_rows
SELECT course, count(*) AS row_count, count(*) - count(sg_total) AS missing_rows,
       missing_rows / row_count AS missing_rate
FROM uncovered_rows
GROUP BY course
