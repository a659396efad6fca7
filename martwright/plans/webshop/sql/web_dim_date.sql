SELECT DISTINCT strftime(order_date, '%Y%m%d')::INT AS date_id, order_date AS full_date, day(order_date)::INT AS day,
       month(order_date)::INT AS month, monthname(order_date) AS month_name, 'Q' || quarter(order_date) AS quarter,
       year(order_date)::INT AS year
FROM web_orders_clean
