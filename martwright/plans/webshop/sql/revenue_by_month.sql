SELECT year, month, month_name, sum(total_amount) AS revenue,
       (row_number() OVER (ORDER BY year, month))::INT AS position
FROM web_fact_sales JOIN web_dim_date USING (date_id)
GROUP BY year, month, month_name
