SELECT order_id, if(outcome = 'loaded', 'amount_differs', 'no_longer_loadable') AS difference,
       f.export_no AS loaded_export, s.export_no AS current_export, f.sales_amount AS warehouse_amount,
       CASE WHEN outcome = 'loaded' THEN s.sales_amount END AS source_amount
FROM insert_if_absent f
JOIN (FROM erp_verdicts QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY export_no DESC, line_no) = 1) s
    USING (order_id)
WHERE outcome != 'loaded' OR s.sales_amount != f.sales_amount
