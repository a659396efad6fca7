SELECT order_id, customer_id, product_id, order_date, qty::INT AS qty, unit_price, discount_pct, sales_amount
FROM erp_verdicts
WHERE is_first AND outcome = 'loaded'
