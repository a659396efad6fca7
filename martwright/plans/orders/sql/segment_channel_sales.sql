SELECT (date_key // 10000)::INT AS year, ((date_key // 100 % 100 + 2) // 3)::INT AS quarter, segment, category,
       sales_channel, count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
       sum(quantity)::BIGINT AS units, sum(gross_amount) AS gross_sales, sum(net_amount) AS net_sales
FROM current_orders
JOIN scd1_upsert USING (customer_id)
JOIN (FROM keys_incremental QUALIFY export_no = max(export_no) OVER ()) USING (product_id)
GROUP BY ALL
