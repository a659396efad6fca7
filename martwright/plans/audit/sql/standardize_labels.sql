SELECT line_no,
       coalesce(nullif(t.customer_email, ''),
                'unknown_' || coalesce(nullif(customer_id, ''), 'nan') || '@unknown.local') AS customer_email,
       coalesce(t.customer_email, '') = '' AS customer_email_was_missing,
       coalesce(nullif(t.province, ''), 'Unknown') AS province,
       coalesce(t.province, '') = '' AS province_was_missing,
       CASE WHEN sex IN ('m', 'male') THEN 'M' WHEN sex IN ('f', 'female') THEN 'F' ELSE 'Unknown' END AS gender,
       CASE WHEN payment IN ('cc', 'card', 'credit card') THEN 'Credit Card'
            WHEN payment IN ('pp', 'promptpay', 'prompt pay') THEN 'PromptPay'
            WHEN payment IN ('cod', 'cash', 'cash on delivery') THEN 'Cash on Delivery'
            WHEN payment IN ('transfer', 'bank_transfer', 'bank transfer') THEN 'Bank Transfer'
            ELSE 'Unknown' END AS payment_method
FROM (
    SELECT *, lower(trim(gender, (FROM white_space))) AS sex, lower(trim(payment_method, (FROM white_space))) AS payment
    FROM audit_transactions
) t
