WITH c AS (
    SELECT export_no, trim(coalesce(COLUMNS('customer_id|province'), ''), (FROM white_space)) FROM customer_master
), p AS (
    SELECT export_no, trim(coalesce(COLUMNS('product_id|unit_price'), ''), (FROM white_space)) FROM product_master
)
SELECT 'customer_id_required' AS rule_name, count(*) AS rows_checked, count(*) FILTER (customer_id = '') AS violations
FROM c
UNION ALL
SELECT 'product_id_required', count(*), count(*) FILTER (product_id = '') FROM p
UNION ALL
SELECT 'customer_id_unique', (SELECT count(*) FROM c), count(*)
FROM (SELECT 1 FROM c WHERE customer_id != '' GROUP BY export_no, customer_id HAVING count(*) > 1)
UNION ALL
SELECT 'product_id_unique', (SELECT count(*) FROM p), count(*)
FROM (SELECT 1 FROM p WHERE product_id != '' GROUP BY export_no, product_id HAVING count(*) > 1)
UNION ALL
SELECT 'customer_id_format', count(*), count(*) FILTER (NOT regexp_full_match(customer_id, '(C\d{4,})?')) FROM c
UNION ALL
SELECT 'product_id_format', count(*), count(*) FILTER (NOT regexp_full_match(product_id, '(P\d{3})?')) FROM p
UNION ALL
SELECT 'province_approved', count(*),
       count(*) FILTER (
           province NOT IN ('Bangkok', 'Chonburi', 'Rayong', 'Chanthaburi', 'Chachoengsao', 'Samut Prakan'))
FROM c
UNION ALL
SELECT 'unit_price_positive', count(*),
       count(*) FILTER (NOT (regexp_full_match(unit_price, '\+?\d*\.?\d*') AND regexp_matches(unit_price, '[1-9]')))
FROM p
