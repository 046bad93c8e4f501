-- uses: dated_starts
SELECT player_id, tournament_id, day AS event_date, sg_total,
       count(sg_total) OVER history AS measured_starts,
       round(avg(sg_total) OVER history, 9) AS form,
       (day - max(day) OVER history)::INTEGER AS days_since_last
FROM dated_starts
WINDOW history AS (
    PARTITION BY player_id ORDER BY start_no ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
