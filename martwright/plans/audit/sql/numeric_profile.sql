SELECT column_name, count(number) AS value_count, favg(number) AS mean_value, stddev_samp(number) AS std_dev,
       min(number) AS min_value, quantile_cont(number, 0.25) AS q1, quantile_cont(number, 0.5) AS q2,
       quantile_cont(number, 0.75) AS q3, max(number) AS max_value
FROM unnest(['quantity', 'unit_price', 'discount_rate', 'transaction_amount']) AS names(column_name)
LEFT JOIN (
    UNPIVOT (SELECT COLUMNS('quantity|unit_price|discount_rate|transaction_amount')::DOUBLE FROM audit_transactions)
    ON COLUMNS(*) INTO NAME column_name VALUE number
) USING (column_name)
GROUP BY column_name
