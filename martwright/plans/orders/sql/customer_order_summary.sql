SELECT customer_id, count(order_id) AS order_count, count(DISTINCT product_id) AS product_count,
       coalesce(sum(net_amount), 0) AS net_sales, min(date_key) AS first_date_key, max(date_key) AS last_date_key,
       first(sales_channel ORDER BY channel_orders DESC, sales_channel) AS usual_channel
FROM scd1_upsert
LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY customer_id, sales_channel) AS channel_orders FROM current_orders
) USING (customer_id)
GROUP BY customer_id
