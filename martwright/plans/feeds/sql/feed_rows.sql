-- Every row of the five order feeds with its business key, its date and its whole content.
SELECT 'web_orders' AS table_name, line_no, order_id AS key_value, order_date AS date_text,
       json_array(*COLUMNS(* EXCLUDE (line_no))) AS content
FROM web_orders
UNION ALL
SELECT 'store_logs', line_no, sale_id, sale_date, json_array(*COLUMNS(* EXCLUDE (line_no)))
FROM store_logs
UNION ALL
SELECT 'audit_transactions', line_no, transaction_id, order_date, json_array(*COLUMNS(* EXCLUDE (line_no)))
FROM audit_transactions
UNION ALL
SELECT 'erp_orders', line_no, order_id, order_date, json_array(*COLUMNS(* EXCLUDE (line_no, export_no)))
FROM erp_orders
UNION ALL
SELECT 'order_batches', line_no, order_id, order_datetime, json_array(*COLUMNS(* EXCLUDE (line_no, batch_no)))
FROM order_batches
