SELECT coalesce(order_date_parse_method, 'all') AS parse_method, count(*) AS row_count,
       count(*) FILTER (late_load) AS late_count, 100.0::DOUBLE * late_count / nullif(row_count, 0) AS late_pct,
       count(*) FILTER (load_delay_hours < 0) AS negative_count, min(load_delay_hours) AS min_hours,
       avg(load_delay_hours) AS mean_hours, median(load_delay_hours) AS median_hours, max(load_delay_hours) AS max_hours
FROM flagged_transactions
GROUP BY ROLLUP (order_date_parse_method)
