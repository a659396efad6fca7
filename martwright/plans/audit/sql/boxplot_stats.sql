WITH amounts AS (
    SELECT unnest(['before', 'after']) AS stage, unnest([transaction_amount, capped_amount]) AS amount
    FROM capped_transactions
    WHERE is_regular AND transaction_amount IS NOT NULL
), quartiles AS (
    SELECT stage,
           v[(n - 1) // 4 + 1] + (v[(n + 2) // 4 + 1] - v[(n - 1) // 4 + 1]) * ((n - 1) % 4) * 0.25 AS low,
           (v[(n - 1) // 2 + 1] + v[n // 2 + 1]) * 0.5 AS middle,
           v[(3 * n - 3) // 4 + 1] + (v[3 * n // 4 + 1] - v[(3 * n - 3) // 4 + 1]) * ((3 * n - 3) % 4) * 0.25 AS high
    FROM (SELECT stage, list(amount ORDER BY amount) AS v, count(*) AS n FROM amounts GROUP BY stage)
)
SELECT stage, count(amount) AS value_count, min(low)::DOUBLE AS q1, min(middle)::DOUBLE AS q2, min(high)::DOUBLE AS q3,
       least(min(amount::DOUBLE) FILTER (inside), q1) AS whisker_low,
       greatest(max(amount::DOUBLE) FILTER (inside), q3) AS whisker_high,
       count(*) FILTER (NOT inside) AS outlier_count
FROM unnest(['before', 'after']) AS stages(stage)
LEFT JOIN (
    SELECT *, amount::DECIMAL(38, 8) BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low) AS inside
    FROM amounts JOIN quartiles USING (stage)
) USING (stage)
GROUP BY stage
