-- uses: clean_results
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS result, season, COLUMNS('^sg_') FROM clean_results
), cells AS (
    FROM numbered UNPIVOT INCLUDE NULLS (v FOR measure IN (COLUMNS('^sg_')))
), pairs AS (
    SELECT a.season, a.measure AS measure_a, b.measure AS measure_b,
           if(b.v IS NULL, NULL, a.v) AS x, if(a.v IS NULL, NULL, b.v) AS y
    FROM cells a JOIN cells b ON a.result = b.result AND a.measure < b.measure
)
SELECT season, measure_a, measure_b, count(x) AS pair_rows,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs
GROUP BY season, measure_a, measure_b
