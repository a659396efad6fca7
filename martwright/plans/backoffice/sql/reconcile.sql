WITH delivered AS (FROM erp_verdicts WHERE is_first_in_export AND outcome = 'loaded')
SELECT export_no, scope, source_valid_rows, warehouse_rows, duplicate_order_ids, source_total_sales,
       warehouse_total_sales,
       if(source_valid_rows = warehouse_rows AND duplicate_order_ids = 0
          AND abs(source_total_sales - warehouse_total_sales) <= 0.01, 'PASS', 'FAIL') AS status
FROM (SELECT DISTINCT export_no, unnest(['all', 'source_keys']) AS scope FROM erp_orders) e,
LATERAL (
    SELECT count(*) AS source_valid_rows, coalesce(sum(sales_amount), 0) AS source_total_sales
    FROM delivered d
    WHERE d.export_no = e.export_no
),
LATERAL (
    SELECT count(*) AS warehouse_rows, count(*) - count(DISTINCT order_id) AS duplicate_order_ids,
           coalesce(sum(sales_amount), 0) AS warehouse_total_sales
    FROM insert_if_absent f
    WHERE f.export_no <= e.export_no
      AND (e.scope = 'all' OR f.order_id IN (SELECT order_id FROM delivered d WHERE d.export_no = e.export_no))
)
