SELECT (row_number() OVER (ORDER BY sum(total_amount) DESC, customer_id))::INT AS position,
       customer_id, customer_name, sum(total_amount) AS total_spend
FROM web_fact_sales JOIN web_dim_customer USING (customer_id)
GROUP BY customer_id, customer_name
QUALIFY position <= 5
