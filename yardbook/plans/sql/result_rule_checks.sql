-- A null verdict means that the row lacks a column that the rule needs.
-- uses: stored_results
WITH verdicts AS (
    SELECT season,
           round(abs(sg_t2g - (sg_arg + sg_app + sg_ott)), 6) > 0.05 AS t2g_sum,
           round(abs(sg_total - (sg_putt + sg_t2g)), 6) > 0.05 AS total_sum,
           CASE WHEN made_cut IS NULL OR finish IS NULL THEN NULL
                WHEN made_cut = 1 THEN finish = 'CUT'
                WHEN made_cut = 0 THEN regexp_full_match(finish, 'T?[0-9]+')
                ELSE true END AS cut_flag,
           n_rounds NOT BETWEEN 1 AND 4 AS rounds,
           CASE WHEN event_date IS NOT NULL
                THEN NOT regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     OR try_cast(event_date AS DATE)::VARCHAR IS DISTINCT FROM event_date
           END AS date
    FROM stored_results
)
SELECT season, rule_name, count(fails) AS checked_rows, count(*) FILTER (fails) AS failed_rows
FROM verdicts UNPIVOT INCLUDE NULLS (fails FOR rule_name IN (COLUMNS(* EXCLUDE season)))
GROUP BY season, rule_name
