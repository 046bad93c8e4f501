-- One row per cell of each export line, unquoted, with what kind of number it is.
WITH split AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS cells
    FROM export_lines
), written AS (
    SELECT *, unnest(cells) AS raw, generate_subscripts(cells, 1)::INTEGER AS column_no FROM split
)
SELECT line_id, file_name, line_no, column_no,
       line_no <> 1 AND regexp_matches(line_text, '[^\x00-\x20]') AS is_data,
       if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw) AS cell,
       cell IN ('', 'NA', 'NaN') AS is_missing,
       regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS is_double,
       regexp_full_match(cell, '[+-]?[0-9]+') AND try_cast(cell AS BIGINT) IS NOT NULL AS is_bigint,
       is_bigint AND try_cast(cell AS INTEGER) IS NOT NULL AS is_int
FROM written
