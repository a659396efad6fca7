SELECT CASE grouping(region, province, store_code)
           WHEN 0 THEN 'store' WHEN 1 THEN 'province' WHEN 3 THEN 'region' ELSE 'total' END AS grain,
       region, province, store_code, count(*) AS sale_count, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(total_amount), 0) AS revenue,
       coalesce(sum(total_amount) FILTER (isodow(sale_date) >= 6), 0) AS weekend_revenue
FROM store_sales
GROUP BY ROLLUP (region, province, store_code)
