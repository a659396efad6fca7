SELECT o.order_id AS transaction_id, customer_id, product_id, strftime(order_date, '%Y%m%d')::INT AS date_id,
       quantity, unit_price, amount AS total_amount
FROM web_orders_clean o
JOIN cross_fill_identity USING (line_no)
JOIN web_dim_customer USING (email)
JOIN web_dim_product USING (product_name)
