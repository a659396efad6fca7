SELECT column_name, coalesce(sum(frequency), 0)::BIGINT AS value_count, count(raw_value) AS distinct_count,
       first(raw_value ORDER BY frequency DESC, raw_value) AS top_value, coalesce(max(frequency), 0) AS top_frequency
FROM unnest(['transaction_id', 'customer_id', 'customer_name', 'customer_email', 'gender', 'province', 'order_date',
             'payment_method', 'order_status', 'is_promotion']) AS names(column_name)
LEFT JOIN text_frequencies USING (column_name)
GROUP BY column_name
