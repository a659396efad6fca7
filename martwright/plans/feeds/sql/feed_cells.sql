-- Every value of the five order feeds as text, with its stored type. An empty feed has one row without a line.
SELECT 'web_orders' AS table_name, column_name, line_no.content AS line_no, unnest(cell)
FROM (UNPIVOT (SELECT {'data_type': typeof(COLUMNS(t.*)), 'content': COLUMNS(t.*)::VARCHAR}
               FROM range(1) LEFT JOIN web_orders t ON true)
      ON COLUMNS(* EXCLUDE (line_no)) INTO NAME column_name VALUE cell)
UNION ALL
SELECT 'store_logs', column_name, line_no.content AS line_no, unnest(cell)
FROM (UNPIVOT (SELECT {'data_type': typeof(COLUMNS(t.*)), 'content': COLUMNS(t.*)::VARCHAR}
               FROM range(1) LEFT JOIN store_logs t ON true)
      ON COLUMNS(* EXCLUDE (line_no)) INTO NAME column_name VALUE cell)
UNION ALL
SELECT 'audit_transactions', column_name, line_no.content AS line_no, unnest(cell)
FROM (UNPIVOT (SELECT {'data_type': typeof(COLUMNS(t.*)), 'content': COLUMNS(t.*)::VARCHAR}
               FROM range(1) LEFT JOIN audit_transactions t ON true)
      ON COLUMNS(* EXCLUDE (line_no)) INTO NAME column_name VALUE cell)
UNION ALL
SELECT 'erp_orders', column_name, line_no.content AS line_no, unnest(cell)
FROM (UNPIVOT (SELECT {'data_type': typeof(COLUMNS(t.*)), 'content': COLUMNS(t.*)::VARCHAR}
               FROM range(1) LEFT JOIN erp_orders t ON true)
      ON COLUMNS(* EXCLUDE (line_no)) INTO NAME column_name VALUE cell)
UNION ALL
SELECT 'order_batches', column_name, line_no.content AS line_no, unnest(cell)
FROM (UNPIVOT (SELECT {'data_type': typeof(COLUMNS(t.*)), 'content': COLUMNS(t.*)::VARCHAR}
               FROM range(1) LEFT JOIN order_batches t ON true)
      ON COLUMNS(* EXCLUDE (line_no)) INTO NAME column_name VALUE cell)
