-- uses: player_season_stats, course_difficulty
WITH boards AS (
    SELECT season, player_id,
           unnest(['sg_putt', 'sg_arg', 'sg_app', 'sg_ott', 'sg_t2g', 'sg_total']) AS measure,
           unnest([*COLUMNS('^sum_sg_[a-z2]+$')]) AS total,
           unnest([*COLUMNS('^sum_.*_rank$')]) AS total_rank,
           unnest([*COLUMNS('^avg_sg_[a-z2]+$')]) AS average,
           unnest([*COLUMNS('^avg_.*_rank$')]) AS average_rank
    FROM player_season_stats
)
SELECT 'total' AS page, season, player_id, NULL::VARCHAR AS course, measure, total AS figure,
       total_rank AS board_rank
FROM boards WHERE total_rank IS NOT NULL
UNION ALL
SELECT 'average', season, player_id, NULL, measure, average, average_rank
FROM boards WHERE average_rank IS NOT NULL
UNION ALL
SELECT 'course', NULL, NULL, course, unnest(['sg_total', 'strokes_vs_par']),
       unnest([avg_sg_total, avg_strokes_vs_par]), unnest([difficulty_rank, avg_strokes_vs_par_rank])
FROM course_difficulty
UNION ALL
SELECT 'trend', season, player_id, NULL, unnest(['sg_total', 'short_game', 'long_game']),
       unnest([avg_sg_total, avg_sg_putt + avg_sg_arg, avg_sg_app + avg_sg_ott]), NULL
FROM player_season_stats
WHERE player_id = (
    SELECT player_id FROM player_season_stats WHERE player_id IS NOT NULL
    ORDER BY season DESC, sum_sg_total_rank, player_id LIMIT 1
)
