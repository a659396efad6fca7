SELECT date_key, sales_channel, count(*) AS order_count, sum(quantity)::BIGINT AS units, sum(net_amount) AS net_sales
FROM current_orders
GROUP BY date_key, sales_channel
