SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS row_count,
       coalesce(sum(copies - versions), 0)::BIGINT AS surplus_rows,
       coalesce(sum(copies - 1), 0)::BIGINT AS surplus_by_key, count(*) FILTER (copies > 1) AS repeated_keys
FROM unnest(['web_orders', 'store_logs', 'audit_transactions', 'erp_orders', 'order_batches']) AS feeds(table_name)
LEFT JOIN (
    SELECT table_name, count(*) AS copies, count(DISTINCT content) AS versions
    FROM feed_rows
    GROUP BY table_name, key_value
) USING (table_name)
GROUP BY table_name
