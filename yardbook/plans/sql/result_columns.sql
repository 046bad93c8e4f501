-- The place, name and type of each column of a result row.
SELECT row_number() OVER ()::INTEGER AS column_no, column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            ELSE lower(column_type) END AS data_type
FROM (DESCRIBE raw_results)
