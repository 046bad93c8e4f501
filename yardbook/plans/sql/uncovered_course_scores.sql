-- uses: uncovered_rows
SELECT column_name, count(v) AS value_count, avg(v) AS mean_value, stddev_samp(v) AS stddev_value,
       min(v) AS min_value, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.75) AS p75, max(v) AS max_value
FROM (
    SELECT unnest(['strokes', 'hole_par']) AS column_name, NULL::DOUBLE AS v
    UNION ALL SELECT 'strokes', strokes FROM uncovered_rows
    UNION ALL SELECT 'hole_par', hole_par FROM uncovered_rows
)
GROUP BY column_name
