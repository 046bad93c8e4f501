-- The reported rows, repeats included, of the courses that have no cleaned row with SG.
-- uses: stored_results, clean_results
FROM stored_results
WHERE season > 2016
  AND course IN (SELECT course FROM clean_results GROUP BY course HAVING count(sg_total) = 0)
