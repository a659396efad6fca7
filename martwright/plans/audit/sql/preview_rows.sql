SELECT selection, (row_number() OVER (PARTITION BY selection ORDER BY line_no))::INT AS position,
       line_no, transaction_id, customer_email, province, quantity
FROM (
    SELECT 'all' AS selection, * FROM audit_transactions
    UNION ALL SELECT 'missing_email', * FROM audit_transactions WHERE coalesce(customer_email, '') = ''
    UNION ALL SELECT 'missing_province', * FROM audit_transactions WHERE coalesce(province, '') = ''
    UNION ALL SELECT 'invalid_quantity', * FROM audit_transactions WHERE coalesce(quantity, 0) NOT BETWEEN 1 AND 20
)
QUALIFY position <= 5
