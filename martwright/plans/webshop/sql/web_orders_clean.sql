SELECT line_no, order_id, product_name, category, order_date, quantity, unit_price,
       coalesce(amount, quantity * unit_price::DECIMAL(38, 2)) AS amount
FROM web_orders_typed
WHERE order_date IS NOT NULL AND quantity > 0 AND unit_price >= 0
