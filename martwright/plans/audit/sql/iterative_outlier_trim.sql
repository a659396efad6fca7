WITH RECURSIVE passes(round_no, value_count, lower_fence, upper_fence, remaining) AS (
    SELECT 0, count(*) + 1, NULL::DOUBLE, NULL::DOUBLE,
           list(transaction_amount::DECIMAL(30, 2) ORDER BY transaction_amount)
    FROM audit_transactions
    WHERE is_promotion IS DISTINCT FROM 'Y' AND transaction_amount IS NOT NULL
    UNION ALL
    SELECT round_no + 1, n, low::DOUBLE, high::DOUBLE, list_filter(v, lambda amount: amount BETWEEN low AND high)
    FROM (
        SELECT round_no, remaining AS v, len(v) AS n,
               v[(n - 1) // 4 + 1] + (v[(n + 2) // 4 + 1] - v[(n - 1) // 4 + 1]) * ((n - 1) % 4) * 0.25 AS q1,
               v[(3 * n - 3) // 4 + 1] + (v[3 * n // 4 + 1] - v[(3 * n - 3) // 4 + 1]) * ((3 * n - 3) % 4) * 0.25 AS q3,
               q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
        FROM passes
        WHERE len(remaining) < value_count
    )
)
SELECT round_no, value_count, lower_fence, upper_fence, value_count - len(remaining) AS removed_count
FROM passes
WHERE round_no > 0
