-- How often each non-null value occurs in each text column of the raw transactions.
SELECT column_name, raw_value, count(*) AS frequency
FROM (
    UNPIVOT audit_transactions
    ON transaction_id, customer_id, customer_name, customer_email, gender, province, order_date, payment_method,
       order_status, is_promotion
    INTO NAME column_name VALUE raw_value
)
GROUP BY column_name, raw_value
