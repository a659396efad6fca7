-- An export's first attempt offers every sold order, and its second only those whose customer and product are known.
WITH offers AS (
    SELECT v.export_no, v.master_reason IS NULL AS is_known, v.sales_amount,
           CASE WHEN v.rule_reason IS NOT NULL THEN 'invalid' WHEN f.export_no < v.export_no THEN 'present'
                WHEN v.master_reason IS NOT NULL THEN 'orphaned' ELSE 'new' END AS verdict
    FROM erp_verdicts v LEFT JOIN insert_if_absent f USING (order_id)
    WHERE v.is_first_in_export AND v.status IN ('paid', 'completed')
), exports AS (
    SELECT export_no,
           count(*) FILTER (verdict = 'invalid') AS invalid,
           count(*) FILTER (verdict = 'invalid' AND is_known) AS invalid_known,
           count(*) FILTER (verdict = 'present') AS present,
           count(*) FILTER (verdict = 'present' AND is_known) AS present_known,
           count(*) FILTER (verdict = 'orphaned') AS orphaned,
           count(*) FILTER (verdict = 'new') AS added,
           coalesce(sum(sales_amount) FILTER (verdict = 'new'), 0) AS added_sales
    FROM (SELECT DISTINCT export_no FROM erp_orders) LEFT JOIN offers USING (export_no)
    GROUP BY export_no
), totals AS (
    SELECT *, (sum(added) OVER so_far)::BIGINT AS stored, sum(added_sales) OVER so_far AS sales
    FROM exports
    WINDOW so_far AS (ORDER BY export_no)
)
SELECT export_no, 1 AS attempt_no, invalid AS rows_invalid, present AS rows_present, orphaned AS rows_orphaned,
       added AS rows_new, orphaned = 0 AS published, if(orphaned = 0, stored, stored - added) AS stored_rows,
       if(orphaned = 0, sales, sales - added_sales) AS stored_sales
FROM totals
UNION ALL
SELECT export_no, 2, invalid_known, present_known + if(orphaned = 0, added, 0), 0, if(orphaned = 0, 0, added), true,
       stored, sales
FROM totals
