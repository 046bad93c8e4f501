-- uses: judged_cells
WITH lines AS (
    SELECT file_name,
           (min(cell) FILTER (readable AND column_name = 'season'))::INTEGER AS season,
           (min(cell) FILTER (readable AND column_name = 'strokes'))::INTEGER AS strokes,
           min(cell) FILTER (readable AND column_name = 'sg_total') AS sg_total
    FROM judged_cells
    GROUP BY line_id, file_name
)
SELECT file_name, season, count(*) AS row_count, count(sg_total) AS measured_rows,
       sum(strokes)::BIGINT AS total_strokes
FROM lines
GROUP BY file_name, season
