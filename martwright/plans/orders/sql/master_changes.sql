SELECT table_name, member_id, export_no, column_name, lag(new_value) OVER by_export AS old_value, new_value
FROM (
    SELECT 'customer_master' AS table_name, customer_id AS member_id, export_no, column_name, new_value
    FROM customer_exports UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (customer_name, province, segment))
    UNION ALL
    SELECT 'product_master', product_id, export_no, column_name, new_value
    FROM product_exports UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (product_name, category))
)
WINDOW by_export AS (PARTITION BY table_name, member_id, column_name ORDER BY export_no)
QUALIFY row_number() OVER by_export > 1 AND old_value IS DISTINCT FROM new_value
