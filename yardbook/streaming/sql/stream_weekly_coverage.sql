-- uses: feed_messages
SELECT date_trunc('week', sent_at)::DATE AS week_start, count(*) AS messages,
       count(*) FILTER (sg_total IS NULL) AS missing_sg,
       count(*) FILTER (tournament_id IS NULL OR player_id IS NULL) AS missing_ids,
       count(*) FILTER (
           length(event_date) = 10 AND day::VARCHAR = event_date AND sent_at::DATE - day > 7
       ) AS late_reports
FROM (SELECT *, try_cast(event_date AS DATE) AS day FROM feed_messages)
GROUP BY week_start
