SELECT column_name, raw_value, row_number() OVER (PARTITION BY column_name ORDER BY raw_value) AS position,
       count(*) OVER (PARTITION BY column_name) AS distinct_count
FROM text_frequencies
WHERE column_name IN ('gender', 'payment_method', 'order_status', 'is_promotion', 'province')
