SELECT order_id, v.customer_id, v.product_id, c.customer_id IS NOT NULL AS customer_matched, name AS customer_name,
       province, email, p.product_id IS NOT NULL AS product_matched, product_name, category, price AS product_price,
       gross_amount, discount_amount, sales_amount
FROM erp_verdicts v
LEFT JOIN clean_customer_list c ON c.customer_id = v.customer_id
LEFT JOIN clean_product_catalog p ON p.product_id = v.product_id
WHERE is_first AND outcome IN ('loaded', 'orphaned')
