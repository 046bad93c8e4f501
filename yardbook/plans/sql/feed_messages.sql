-- Each message of the feed once, with NaN read as null.
-- uses: result_feed as raw_results, stored_results
SELECT DISTINCT * FROM stored_results
