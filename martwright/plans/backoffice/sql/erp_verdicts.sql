-- Every back-office order row, typed, priced and judged on its own.
WITH texts AS (
    SELECT line_no, export_no, trim(coalesce(COLUMNS('_id|order_date|status'), ''), (FROM white_space)),
           regexp_extract(regexp_replace(COLUMNS('qty|unit_price|discount_pct'), '[^0-9.-]', '', 'g'),
                          '^-?(\d+\.?\d*|\.\d+)$')
    FROM erp_orders
), typed AS (
    SELECT line_no, export_no, order_id, customer_id, product_id, lower(status) AS status,
           CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d?-\d\d?|\d{4}/\d\d?/\d\d?')
                THEN try_strptime(replace(order_date, '/', '-'), '%Y-%m-%d')
                WHEN regexp_full_match(order_date, '\d\d?/\d\d?/\d{4}|\d\d?-[A-Za-z]{3}-\d{4}')
                THEN try_strptime(order_date, ['%d/%m/%Y', '%d-%b-%Y']) END::DATE AS any_date,
           CASE WHEN year(any_date) > 0 THEN any_date END AS order_date,
           CASE WHEN try_cast(regexp_replace(qty, '\..*', '.0') AS INT) IS NOT NULL THEN qty::DOUBLE END AS qty,
           regexp_matches(t.qty, '\.\d*[1-9]') AS is_fraction,
           try_cast(regexp_replace(unit_price, '(\.\d{3})\d+', '\1') AS DECIMAL(18, 2)) AS unit_price,
           try_cast(regexp_replace(discount_pct, '(\.\d{3})\d+', '\1') AS DECIMAL(7, 2))::DECIMAL(9, 4) AS discount_pct
    FROM texts t
), reasons AS (
    SELECT *,
           CASE WHEN order_date IS NULL THEN 'invalid order_date'
                WHEN coalesce(qty, 0) <= 0 THEN 'qty <= 0'
                WHEN coalesce(unit_price, 0) <= 0 THEN 'unit_price <= 0'
                WHEN coalesce(discount_pct, -1) NOT BETWEEN 0 AND 100 THEN 'discount_pct out of range 0-100'
                WHEN is_fraction THEN 'qty not an integer' END AS rule_reason,
           CASE WHEN customer_id NOT IN (SELECT customer_id FROM clean_customer_list) THEN 'customer_id not in master'
                WHEN product_id NOT IN (SELECT product_id FROM clean_product_catalog) THEN 'product_id not in master'
           END AS master_reason
    FROM typed
)
SELECT *,
       CASE WHEN rule_reason IS NOT NULL THEN 'rejected' WHEN status NOT IN ('paid', 'completed') THEN 'filtered'
            WHEN master_reason IS NOT NULL THEN 'orphaned' ELSE 'loaded' END AS outcome,
       try_cast(qty AS INT) * unit_price::DECIMAL(38, 2) AS gross_amount,
       round(gross_amount * discount_pct::DECIMAL(7, 2) * 0.01, 2)::DECIMAL(38, 2) AS discount_amount,
       gross_amount - discount_amount AS sales_amount,
       line_no = min(line_no) OVER (PARTITION BY order_id) AS is_first,
       line_no = min(line_no) OVER (PARTITION BY order_id, export_no) AS is_first_in_export
FROM reasons
