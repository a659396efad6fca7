SELECT line_no, nullif(v.order_id, '') AS order_id, nullif(v.customer_id, '') AS customer_id,
       nullif(v.product_id, '') AS product_id, nullif(o.order_date, '') AS order_date, nullif(o.qty, '') AS qty,
       nullif(o.unit_price, '') AS unit_price, nullif(o.discount_pct, '') AS discount_pct,
       nullif(v.status, '') AS status, if(outcome = 'rejected', 'orders_rule', 'merge_master') AS reject_stage,
       coalesce(rule_reason, master_reason) AS reject_reason
FROM erp_verdicts v JOIN erp_orders o USING (line_no)
WHERE is_first AND outcome IN ('rejected', 'orphaned')
