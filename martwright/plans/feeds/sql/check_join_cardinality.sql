WITH master_keys AS (
    SELECT table_name, trim(id, (FROM white_space)) AS key_value, count(*) AS master_rows
    FROM (SELECT 'crm_customers' AS table_name, customer_id AS id FROM crm_customers
          UNION ALL SELECT 'catalog_products', product_id FROM catalog_products
          UNION ALL SELECT 'customer_master', customer_id FROM customer_master
          UNION ALL SELECT 'product_master', product_id FROM product_master)
    GROUP BY 1, 2
), feed_keys AS (
    SELECT table_name, trim(id, (FROM white_space)) AS key_value, count(*) AS lookups
    FROM (SELECT 'crm_customers' AS table_name, customer_id AS id FROM erp_orders
          UNION ALL SELECT 'catalog_products', product_id FROM erp_orders
          UNION ALL SELECT 'customer_master', customer_id FROM order_batches
          UNION ALL SELECT 'product_master', product_id FROM order_batches)
    GROUP BY 1, 2
)
SELECT table_name, count(key_value) AS distinct_keys, count(*) FILTER (master_rows > 1) AS repeated_keys,
       coalesce(max(master_rows), 0) AS max_rows_per_key,
       coalesce(sum(lookups * (master_rows - 1)), 0)::BIGINT AS extra_rows, repeated_keys = 0 AS many_to_one
FROM unnest(['crm_customers', 'catalog_products', 'customer_master', 'product_master']) AS masters(table_name)
LEFT JOIN (FROM master_keys WHERE key_value != '') USING (table_name)
LEFT JOIN feed_keys USING (table_name, key_value)
GROUP BY table_name
