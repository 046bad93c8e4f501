-- uses: counted_results
SELECT * EXCLUDE (pos, unnamed_2, unnamed_3, unnamed_4, copies),
       CASE WHEN regexp_full_match(finish, 'T?[0-9]+')
            THEN try_cast(ltrim(finish, 'T') AS INTEGER) END AS finish_position
FROM counted_results
WHERE copies = 1 AND season > 2016
