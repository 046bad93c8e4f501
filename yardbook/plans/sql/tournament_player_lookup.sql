WITH asked AS (
    SELECT DISTINCT tournament_id, player_id FROM result_feed
    WHERE tournament_id IS NOT NULL AND player_id IS NOT NULL
), stored AS (
    SELECT CASE WHEN typeof(COLUMNS(*)) <> 'DOUBLE' OR COLUMNS(*)::VARCHAR NOT LIKE '%nan'
                THEN COLUMNS(*) END
    FROM raw_results
)
SELECT asked.*,
       count(stored.player_id) OVER (PARTITION BY asked.tournament_id, asked.player_id)
           AS stored_rows,
       stored.* EXCLUDE (tournament_id, player_id, unnamed_2, unnamed_3, unnamed_4)
FROM asked LEFT JOIN stored
    ON stored.tournament_id = asked.tournament_id AND stored.player_id = asked.player_id
