SELECT (date_key // 100)::INT AS year_month, count(*) AS order_count,
       count(*) FILTER (net_amount != other_amount) AS orders_differing,
       sum(net_amount) AS net_rounded, sum(other_amount) AS discount_rounded
FROM (SELECT *, gross_amount - round(gross_amount * discount_pct * 0.01, 2) AS other_amount FROM current_orders)
GROUP BY year_month
