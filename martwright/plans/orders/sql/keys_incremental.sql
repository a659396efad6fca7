SELECT e.export_no, product_id,
       row_number() OVER (PARTITION BY e.export_no ORDER BY min([p.export_no, line_no])) AS product_key,
       last(product_name ORDER BY p.export_no) AS product_name, last(category ORDER BY p.export_no) AS category
FROM (SELECT DISTINCT export_no FROM product_master) e JOIN product_exports p ON p.export_no <= e.export_no
GROUP BY e.export_no, product_id
