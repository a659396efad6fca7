SELECT *, violations = 0 AS passed
FROM (
    UNPIVOT (
        SELECT count(*) FILTER (order_id = '') AS order_id_not_null,
               count(*) FILTER (customer_id = '') AS customer_id_not_null,
               count(*) FILTER (product_id = '') AS product_id_not_null,
               count(*) - count(order_date) AS order_date_not_null,
               count(*) - count(qty) AS qty_not_null,
               count(*) - count(unit_price) AS unit_price_not_null,
               count(*) - count(discount_pct) AS discount_pct_not_null,
               count(DISTINCT order_id) FILTER (order_id != '' AND NOT is_first) AS order_id_unique,
               count(*) FILTER (qty <= 0) AS qty_positive,
               count(*) FILTER (unit_price <= 0) AS unit_price_positive,
               count(*) FILTER (discount_pct NOT BETWEEN 0 AND 100) AS discount_pct_range
        FROM erp_verdicts
    ) ON COLUMNS(*) INTO NAME constraint_name VALUE violations
)
