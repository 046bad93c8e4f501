-- uses: clean_results
WITH used AS (
    SELECT season, player_id, sg_total,
           date_trunc('week', try_cast(event_date AS DATE))::DATE AS played_in
    FROM clean_results
    WHERE player_id IS NOT NULL AND played_in IS NOT NULL
      AND regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND event_date >= '0001'
), totals AS (
    SELECT season, week_start, player_id, count(*) AS tournaments_played,
           round(sum(sg_total), 9) AS sum_sg_total, round(avg(sg_total), 9) AS avg_sg_total
    FROM used JOIN (SELECT DISTINCT season, played_in AS week_start FROM used) USING (season)
    WHERE played_in <= week_start
    GROUP BY season, week_start, player_id
), ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY season, week_start ORDER BY sum_sg_total DESC)::INTEGER
               AS total_rank,
           CASE WHEN tournaments_played >= 10 THEN rank() OVER (
               PARTITION BY season, week_start, tournaments_played >= 10 ORDER BY avg_sg_total DESC
           )::INTEGER END AS average_rank
    FROM totals
)
SELECT *, lag(total_rank) OVER (PARTITION BY season, player_id ORDER BY week_start) - total_rank
              AS places_gained
FROM ranked
