SELECT row_number() OVER (ORDER BY customer_name, email) AS customer_id, customer_name, email
FROM (
    SELECT email, arg_min(customer_name, line_no) AS customer_name
    FROM web_orders_clean JOIN cross_fill_identity USING (line_no)
    GROUP BY email
)
