SELECT DISTINCT strftime(sale_date, '%Y%m%d')::INT AS date_key, sale_date AS full_date, year(sale_date)::INT AS year,
       quarter(sale_date)::INT AS quarter, month(sale_date)::INT AS month, monthname(sale_date) AS month_name,
       day(sale_date)::INT AS day, dayname(sale_date) AS day_name, isodow(sale_date) >= 6 AS is_weekend
FROM store_sales
WHERE sale_date IS NOT NULL
