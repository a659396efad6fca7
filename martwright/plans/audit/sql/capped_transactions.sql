-- The flagged transactions with their fences and their exact capped amount.
SELECT *, is_promotion IS DISTINCT FROM 'Y' AS is_regular,
       CASE WHEN is_regular AND transaction_amount < lower_fence THEN lower_fence
            WHEN is_regular AND transaction_amount > upper_fence THEN upper_fence
            ELSE transaction_amount END AS capped_amount,
       is_regular AND coalesce(capped_amount != transaction_amount, true) AS outlier_flag_before_capping
FROM flagged_transactions JOIN amount_fences ON true
