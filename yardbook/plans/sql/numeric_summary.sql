-- uses: stored_results, result_columns
WITH cells AS (
    SELECT column_name, try_cast(cell AS DOUBLE) AS v
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM stored_results)
          ON COLUMNS(*) INTO NAME column_name VALUE cell)
)
SELECT column_name, count(v) AS value_count, avg(v) AS mean_value, stddev_samp(v) AS stddev_value,
       min(v) AS min_value, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.75) AS p75, max(v) AS max_value
FROM result_columns LEFT JOIN cells USING (column_name)
WHERE data_type IN ('int', 'double')
GROUP BY column_name
