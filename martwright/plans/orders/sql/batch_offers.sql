-- What each batch offers for each order: its latest valid row, priced, with the time cut to seconds.
SELECT order_id, strftime(order_datetime, '%Y%m%d')::INT AS date_key, customer_id, product_id, quantity, unit_price,
       discount_pct, quantity * unit_price::DECIMAL(38, 2) AS gross_amount,
       round(gross_amount * (1 - discount_pct * 0.01), 2)::DECIMAL(38, 2) AS net_amount, payment_method, sales_channel,
       date_trunc('second', v.updated_at) AS updated_at, batch_no AS source_batch, line_no, order_datetime
FROM order_verdicts v
WHERE reason_code IS NULL
QUALIFY row_number() OVER (PARTITION BY batch_no, order_id ORDER BY v.updated_at DESC, line_no DESC) = 1
