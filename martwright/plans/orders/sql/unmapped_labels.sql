SELECT column_name, label, count(*) AS row_count, min(batch_no) AS first_batch, max(batch_no) AS last_batch
FROM (
    UNPIVOT (SELECT batch_no, lower(trim(COLUMNS('payment_method|sales_channel'), (FROM white_space)))
             FROM order_batches)
    ON payment_method, sales_channel INTO NAME column_name VALUE label
)
WHERE column_name = 'payment_method' AND label NOT IN ('', 'cash', 'credit card', 'bank transfer', 'promptpay')
   OR column_name = 'sales_channel' AND label NOT IN ('', 'store', 'online', 'marketplace', 'e-commerce')
GROUP BY column_name, label
