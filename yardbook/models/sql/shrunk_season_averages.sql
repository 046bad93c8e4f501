-- uses: clean_results
WITH measured AS (
    SELECT season, player_id, sg_total, avg(sg_total) OVER (PARTITION BY season, player_id) AS own
    FROM clean_results
    WHERE player_id IS NOT NULL AND sg_total IS NOT NULL
), players AS (
    SELECT season, player_id, count(*) AS n, min(own) AS a, sum((sg_total - own) ^ 2) AS squares
    FROM measured
    GROUP BY season, player_id
), seasons AS (
    SELECT season, avg(a) AS m, sum(squares) / nullif(sum(n - 1), 0) AS w,
           var_samp(a) - w * avg(1 / n) AS b
    FROM players
    GROUP BY season
)
SELECT season, player_id, n AS measured_starts, round(a, 9) AS avg_sg_total,
       round(r, 9) AS reliability, round(m + r * (a - m), 9) AS shrunk_avg
FROM (SELECT *, if(b > 0, b / (b + w / n), 0) AS r FROM players JOIN seasons USING (season))
