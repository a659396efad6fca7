SELECT order_id, customer_id, product_id, order_date, qty::INT AS qty, unit_price, discount_pct, sales_amount, export_no
FROM erp_verdicts
WHERE is_first_in_export AND outcome = 'loaded'
QUALIFY export_no = min(export_no) OVER (PARTITION BY order_id)
