SELECT row_number() OVER (ORDER BY run_id, line_no) AS quarantine_id, run_id, batch_no AS source_batch, line_no,
       nullif(v.order_id, '') AS order_id, nullif(o.order_datetime, '') AS order_datetime,
       nullif(v.customer_id, '') AS customer_id, nullif(v.product_id, '') AS product_id,
       nullif(o.quantity, '') AS quantity, nullif(o.unit_price, '') AS unit_price,
       nullif(o.discount_pct, '') AS discount_pct, nullif(o.payment_method, '') AS payment_method,
       nullif(o.sales_channel, '') AS sales_channel, nullif(o.updated_at, '') AS updated_at, reason_code
FROM order_verdicts v JOIN order_batches o USING (line_no, batch_no) JOIN run_log_replay USING (batch_no)
WHERE reason_code IS NOT NULL
