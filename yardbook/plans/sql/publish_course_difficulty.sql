-- uses: exported_results as raw_results, course_difficulty
FROM course_difficulty
