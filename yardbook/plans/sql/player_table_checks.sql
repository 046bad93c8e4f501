-- uses: player_season_stats
WITH failures AS (
    SELECT season,
           (avg_sg_total_rank IS NULL) = (tournaments_played >= 10 AND player_id IS NOT NULL)
               AS average_rank,
           sum_sg_total_rank IS NULL AS total_rank,
           wins > top_5_finishes OR top_5_finishes > top_10_finishes
               OR top_10_finishes > tournaments_played AS finish_counts,
           cuts_made < top_10_finishes OR cuts_made > tournaments_played AS cut_count,
           round(abs(avg_sg_total - avg_sg_putt - avg_sg_t2g), 6) > 0.05 AS total_sum
    FROM player_season_stats
)
SELECT season, rule_name, count(fails) AS checked_rows, count(*) FILTER (fails) AS failed_rows
FROM failures UNPIVOT INCLUDE NULLS (fails FOR rule_name IN (COLUMNS(* EXCLUDE season)))
GROUP BY season, rule_name
