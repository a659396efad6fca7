SELECT line_no, order_id, order_date, quantity, unit_price,
       coalesce(amount, quantity * unit_price::DECIMAL(38, 2)) AS amount,
       CASE WHEN order_date IS NULL THEN 'no date' WHEN unit_price IS NULL THEN 'no price'
            WHEN coalesce(quantity, 0) <= 0 THEN 'no positive quantity' ELSE 'negative price' END AS drop_reason
FROM web_orders_typed ANTI JOIN web_orders_clean USING (line_no)
