SELECT category, sum(quantity)::BIGINT AS units_sold, sum(total_amount) AS revenue,
       (row_number() OVER (ORDER BY sum(total_amount) DESC, category))::INT AS position
FROM web_fact_sales JOIN web_dim_product USING (product_id)
GROUP BY category
