SELECT row_number() OVER (ORDER BY min(line_no)) AS product_key, product_name, category
FROM store_sales
GROUP BY product_name, category
