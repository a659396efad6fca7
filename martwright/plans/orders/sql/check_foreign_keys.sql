SELECT line_no, batch_no, 'customer_id' AS key_name, customer_id AS key_value
FROM order_verdicts ANTI JOIN customer_exports USING (customer_id)
WHERE customer_id NOT IN ('', 'nan')
UNION ALL
SELECT line_no, batch_no, 'product_id', product_id
FROM order_verdicts ANTI JOIN product_exports USING (product_id)
WHERE product_id NOT IN ('', 'nan')
