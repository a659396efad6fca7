SELECT line_no, coalesce(quantity < 1 OR quantity > 20, true) AS quantity_was_invalid,
       round(quantity * unit_price::DECIMAL(38, 2) * (1 - discount_rate), 2)::DECIMAL(38, 2) AS expected_amount,
       transaction_amount - expected_amount AS amount_diff,
       coalesce(abs(amount_diff) > 1, false) AS accuracy_flag,
       nullif(t.order_status, '') AS order_status_raw,
       coalesce(status, 'Unknown') AS order_status, status IS NULL AS order_status_was_invalid
FROM (
    SELECT *, CASE lower(trim(order_status, (FROM white_space)))
                  WHEN 'completed' THEN 'Completed' WHEN 'done' THEN 'Completed' WHEN 'processing' THEN 'Processing'
                  WHEN 'cancelled' THEN 'Cancelled' WHEN 'cancel' THEN 'Cancelled' WHEN 'returned' THEN 'Returned'
              END AS status
    FROM audit_transactions
) t
