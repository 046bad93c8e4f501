-- uses: dated_starts
WITH streaks AS (
    SELECT player_id, count(*) AS length, min(day) AS first_day, max(day) AS last_day,
           max(start_no) AS last_start
    FROM (SELECT *, start_no - row_number() OVER (PARTITION BY player_id ORDER BY start_no) AS gap
          FROM dated_starts WHERE made_cut = 1)
    GROUP BY player_id, gap
)
SELECT player_id, starts, coalesce(max(length), 0) AS longest_streak,
       first(first_day ORDER BY length DESC, last_start) AS streak_start,
       first(last_day ORDER BY length DESC, last_start) AS streak_end,
       coalesce(max(length) FILTER (last_start = starts), 0) AS current_streak
FROM (SELECT player_id, count(*) AS starts FROM dated_starts GROUP BY player_id)
LEFT JOIN streaks USING (player_id)
GROUP BY player_id, starts
