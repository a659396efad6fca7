SELECT count(transaction_amount) FILTER (is_regular) AS value_count,
       count(*) FILTER (is_regular AND transaction_amount IS NULL) AS null_count,
       count(*) FILTER (NOT is_regular) AS promotion_rows,
       min(q1)::DOUBLE AS q1, min(q3)::DOUBLE AS q3,
       min(lower_fence)::DOUBLE AS lower_fence, min(upper_fence)::DOUBLE AS upper_fence,
       count(*) FILTER (capped_amount > transaction_amount) AS capped_low,
       count(*) FILTER (capped_amount < transaction_amount) AS capped_high
FROM capped_transactions
