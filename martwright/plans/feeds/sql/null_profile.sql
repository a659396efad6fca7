SELECT table_name, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                      ELSE lower(data_type) END AS data_type,
       count(line_no) AS row_count, count(line_no) - count(content) AS null_count,
       count(*) FILTER (trim(content, (FROM white_space)) = '') AS blank_count
FROM feed_cells
GROUP BY 1, 2, 3
