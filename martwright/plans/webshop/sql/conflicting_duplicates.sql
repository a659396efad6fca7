SELECT order_id, column_name, count(*) AS copies,
       count(DISTINCT lower(trim(coalesce(raw_value, ''), (FROM white_space)))) AS distinct_values,
       first(raw_value ORDER BY line_no) AS kept_value
FROM web_orders UNPIVOT INCLUDE NULLS (
    raw_value FOR column_name IN (customer_name, email, product, category, order_date, quantity, unit_price, amount)
)
WHERE order_id != ''
GROUP BY order_id, column_name
HAVING distinct_values > 1
