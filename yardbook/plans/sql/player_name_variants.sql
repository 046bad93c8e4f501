SELECT player_id, count(*) AS spellings, first(player ORDER BY n DESC, player) AS usual_name,
       max(n) AS usual_rows, (sum(n) - max(n))::BIGINT AS other_rows
FROM (
    SELECT player_id, player, count(*) AS n
    FROM raw_results
    WHERE player_id IS NOT NULL AND player IS NOT NULL
    GROUP BY player_id, player
)
GROUP BY player_id
HAVING spellings > 1
