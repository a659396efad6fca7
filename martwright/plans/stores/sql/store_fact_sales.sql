SELECT row_number() OVER (ORDER BY line_no) AS sale_key, sale_id, strftime(sale_date, '%Y%m%d')::INT AS date_key,
       dense_rank() OVER (ORDER BY location_line) AS location_key,
       dense_rank() OVER (ORDER BY product_line) AS product_key,
       quantity, unit_price, discount_percent, total_amount
FROM (
    SELECT *, min(line_no) OVER (PARTITION BY store_code, branch, province, region) AS location_line,
           min(line_no) OVER (PARTITION BY product_name, category) AS product_line
    FROM store_sales
)
