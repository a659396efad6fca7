WITH raw AS (SELECT nullif(COLUMNS(* EXCLUDE (line_no, quantity))::VARCHAR, ''), quantity FROM audit_transactions),
     clean AS (SELECT * EXCLUDE (line_no) FROM audited_transactions)
SELECT 'Total rows' AS metric, (SELECT count(*) FROM raw) AS before_count, (SELECT count(*) FROM clean) AS after_count
UNION ALL SELECT 'Missing Customer_Email',
    (SELECT count(*) FROM raw WHERE customer_email IS NULL), (SELECT count(*) FROM clean WHERE customer_email IS NULL)
UNION ALL SELECT 'Missing Province',
    (SELECT count(*) FROM raw WHERE province IS NULL), (SELECT count(*) FROM clean WHERE province IS NULL)
UNION ALL SELECT 'Exact duplicate rows',
    (SELECT count(*) - count(DISTINCT raw) FROM raw), (SELECT count(*) - count(DISTINCT clean) FROM clean)
UNION ALL SELECT 'Duplicate Transaction_ID (business key)',
    (SELECT count(*) - count(DISTINCT [transaction_id]) FROM raw),
    (SELECT count(*) - count(DISTINCT [transaction_id]) FROM clean)
UNION ALL SELECT 'Order_Date requiring fallback/imputation',
    NULL, (SELECT count(*) FROM clean WHERE order_date_was_imputed)
UNION ALL SELECT 'Invalid Quantity (outside 1-20)',
    (SELECT count(*) FROM raw WHERE quantity IS NULL OR quantity NOT BETWEEN 1 AND 20),
    (SELECT count(*) FROM clean WHERE quantity_was_invalid)
UNION ALL SELECT 'Transaction_Amount mismatched vs formula (Accuracy_Flag)',
    NULL, (SELECT count(*) FROM clean WHERE accuracy_flag)
UNION ALL SELECT 'Invalid Order_Status (raw, non-standard)',
    (SELECT count(*) FROM raw
     WHERE coalesce(order_status, '') NOT IN ('Completed', 'Processing', 'Cancelled', 'Returned')),
    (SELECT count(*) FROM clean WHERE order_status_was_invalid)
UNION ALL SELECT 'Outliers among non-promotion Transaction_Amount',
    (SELECT count(*) FROM clean WHERE outlier_flag_before_capping),
    (SELECT count(*) FROM capped_transactions
     WHERE is_regular AND capped_amount NOT BETWEEN lower_fence AND upper_fence)
UNION ALL SELECT 'Late loads (> 24 hours)', count(*), count(*) FROM clean WHERE late_load
