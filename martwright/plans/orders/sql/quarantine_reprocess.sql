WITH first_load AS (
    SELECT *, CASE
        WHEN reason_code IN ('MISSING_ORDER_ID', 'INVALID_ORDER_DATETIME', 'MISSING_CUSTOMER_ID') THEN reason_code
        WHEN customer_id NOT IN (
            SELECT customer_id FROM customer_exports WHERE export_no = (SELECT min(export_no) FROM customer_master)
        ) THEN 'CUSTOMER_NOT_FOUND'
        WHEN reason_code = 'MISSING_PRODUCT_ID' THEN reason_code
        WHEN product_id NOT IN (
            SELECT product_id FROM product_exports WHERE export_no = (SELECT min(export_no) FROM product_master)
        ) THEN 'PRODUCT_NOT_FOUND'
        ELSE reason_code END AS first_reason
    FROM order_verdicts
)
SELECT line_no, order_id, first_reason, reason_code AS new_reason, CASE
    WHEN reason_code IS NOT NULL THEN 'rejected'
    WHEN row_number() OVER (PARTITION BY order_id, reason_code ORDER BY updated_at DESC, line_no DESC) > 1
        THEN 'duplicate'
    WHEN stored IS NULL THEN 'new'
    WHEN date_trunc('second', updated_at) > stored THEN 'newer'
    ELSE 'stale' END AS outcome
FROM first_load
LEFT JOIN (
    SELECT order_id, date_trunc('second', max(updated_at)) AS stored
    FROM first_load
    WHERE first_reason IS NULL
    GROUP BY order_id
) USING (order_id)
WHERE first_reason IN ('CUSTOMER_NOT_FOUND', 'PRODUCT_NOT_FOUND')
