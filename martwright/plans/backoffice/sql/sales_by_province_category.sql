SELECT province, category, count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
       sum(qty)::BIGINT AS units, sum(sales_amount) AS total_sales
FROM erp_fact_sales JOIN clean_customer_list USING (customer_id) JOIN clean_product_catalog USING (product_id)
GROUP BY province, category
