-- uses: stored_results
SELECT row_number() OVER (ORDER BY pos, finish)::INTEGER AS row_no, pos, finish
FROM (SELECT DISTINCT pos, finish FROM stored_results)
QUALIFY row_no <= 30
