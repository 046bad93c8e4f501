-- uses: repeated_key_conflicts
SELECT column_name, count(*) AS conflicting_pairs,
       count(*) FILTER (differing_columns = column_name) AS sole_conflicts
FROM repeated_key_conflicts, unnest(string_split(differing_columns, ',')) AS named (column_name)
WHERE differing_columns <> ''
GROUP BY column_name
