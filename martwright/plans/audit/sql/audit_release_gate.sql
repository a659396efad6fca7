SELECT line_no, transaction_id, failed_rules,
       CASE WHEN failed_rules IS NOT NULL THEN 'hold' WHEN accuracy_flag AND is_promotion = 'Y' THEN 'review'
            ELSE 'release' END AS route
FROM (
    SELECT *, nullif(concat_ws(',',
               if(transaction_id IS NULL, 'transaction_id_not_null', NULL),
               if(customer_id IS NULL, 'customer_id_not_null', NULL),
               if(transaction_amount IS NULL, 'transaction_amount_not_null', NULL),
               if(quantity NOT BETWEEN 1 AND 20, 'quantity_range', NULL),
               if(discount_rate NOT BETWEEN 0 AND 1, 'discount_rate_range', NULL),
               if(count(transaction_id) OVER (PARTITION BY transaction_id) > 1, 'transaction_id_unique', NULL)
           ), '') AS failed_rules
    FROM audited_transactions
)
