-- uses: stored_results
SELECT finish, finish_position, count(*) AS row_count,
       count(*) FILTER (pos IS NULL) AS pos_missing,
       count(*) FILTER (pos = finish_position) AS pos_agrees,
       row_count - pos_missing - pos_agrees AS pos_differs
FROM (
    SELECT *, CASE WHEN regexp_full_match(finish, 'T?[0-9]+')
                   THEN try_cast(ltrim(finish, 'T') AS INTEGER) END AS finish_position
    FROM stored_results
)
GROUP BY finish, finish_position
