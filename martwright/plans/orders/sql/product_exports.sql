-- The winning row of each product in each export.
SELECT *
FROM (SELECT line_no, export_no, trim(product_id, (FROM white_space)) AS product_id,
             nullif(COLUMNS('product_name|category'), '')
      FROM product_master)
WHERE product_id != ''
QUALIFY line_no = max(line_no) OVER (PARTITION BY export_no, product_id)
