SELECT order_id, bad.line_no AS first_line_no, bad.outcome AS first_outcome, good.line_no AS valid_line_no,
       good.sales_amount
FROM erp_verdicts bad JOIN erp_verdicts good USING (order_id)
WHERE bad.is_first AND bad.outcome != 'loaded' AND good.outcome = 'loaded'
QUALIFY good.line_no = min(good.line_no) OVER (PARTITION BY order_id)
