SELECT row_number() OVER (ORDER BY min([export_no, line_no])) AS customer_key, customer_id,
       last(customer_name ORDER BY export_no) AS customer_name, last(province ORDER BY export_no) AS province,
       last(segment ORDER BY export_no) AS segment, max(export_no) AS last_export
FROM customer_exports
GROUP BY customer_id
