SELECT store_code, year_month,
       (row_number() OVER (PARTITION BY store_code, year_month ORDER BY revenue DESC, product_name))::INT AS position,
       product_name, units, revenue
FROM (
    SELECT store_code, strftime(sale_date, '%Y%m')::INT AS year_month, product_name,
           sum(quantity)::BIGINT AS units, sum(total_amount) AS revenue
    FROM store_sales
    WHERE store_code IS NOT NULL AND product_name IS NOT NULL AND sale_date IS NOT NULL AND total_amount IS NOT NULL
    GROUP BY ALL
)
QUALIFY position <= 3
