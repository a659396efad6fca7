-- The exact quartiles and fences of the flagged transactions that are not promotions.
SELECT v[(n - 1) // 4 + 1] + (v[(n + 2) // 4 + 1] - v[(n - 1) // 4 + 1]) * ((n - 1) % 4) * 0.25 AS q1,
       v[(3 * n - 3) // 4 + 1] + (v[3 * n // 4 + 1] - v[(3 * n - 3) // 4 + 1]) * ((3 * n - 3) % 4) * 0.25 AS q3,
       q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM (
    SELECT list(transaction_amount::DECIMAL(38, 2) ORDER BY transaction_amount) AS v, count(*) AS n
    FROM flagged_transactions
    WHERE is_promotion IS DISTINCT FROM 'Y' AND transaction_amount IS NOT NULL
)
