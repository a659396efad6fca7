-- The winning row of each customer in each export.
SELECT *
FROM (SELECT line_no, export_no, nullif(trim(COLUMNS('customer_id|province'), (FROM white_space)), ''),
             nullif(COLUMNS('customer_name|segment'), '')
      FROM customer_master)
WHERE customer_id IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY export_no, customer_id)
