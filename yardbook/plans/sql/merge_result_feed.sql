-- uses: merged_results
SELECT * EXCLUDE (unnamed_2, unnamed_3, unnamed_4) FROM merged_results
