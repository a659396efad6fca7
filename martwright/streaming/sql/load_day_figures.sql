SELECT load_timestamp::DATE AS load_date, count(*) AS row_count, count(*) FILTER (late_load) AS late_count,
       count(*) FILTER (load_delay_hours < 0) AS negative_count,
       count(*) FILTER (order_date_was_imputed) AS imputed_count, max(load_delay_hours) AS max_delay_hours
FROM audit_transactions JOIN resolve_ambiguous_date USING (line_no)
WHERE load_timestamp IS NOT NULL
GROUP BY load_date
