-- uses: season_summaries
SELECT count(*) AS player_seasons, avg(n) AS mean_events, stddev_samp(n) AS stddev_events,
       min(n) AS min_events,
       quantile_cont(n, 0.1) AS p10, quantile_cont(n, 0.25) AS p25, quantile_cont(n, 0.5) AS p50,
       quantile_cont(n, 0.75) AS p75, quantile_cont(n, 0.9) AS p90,
       max(n) AS max_events
FROM (SELECT tournaments_played AS n FROM season_summaries)
