-- The course table as it stands after the feed.
-- uses: merged_results as raw_results, course_difficulty
FROM course_difficulty
