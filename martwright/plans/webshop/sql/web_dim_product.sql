SELECT row_number() OVER (ORDER BY category, product_name) AS product_id, product_name, category
FROM (
    SELECT product_name, coalesce(arg_min(category, line_no) FILTER (category != 'Unknown'), 'Unknown') AS category
    FROM web_orders_clean
    GROUP BY product_name
)
