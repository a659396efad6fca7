SELECT product_id, nullif(product_name, '') AS product_name,
       if(category_name IN ('', 'None', 'nan'), 'Unknown', category_name) AS category, pricing_price AS price
FROM (SELECT line_no, pricing_price, trim(coalesce(COLUMNS('_id|_name'), ''), (FROM white_space)) FROM flat_catalog)
QUALIFY line_no = min(line_no) OVER (PARTITION BY product_id)
