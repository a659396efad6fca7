-- The first row of each sale with tidy labels, before regions are filled.
SELECT line_no, quantity, unit_price, coalesce(discount_percent, 0)::DECIMAL(9, 4) AS discount_percent,
       nullif(COLUMNS(['sale_id', 'store_code']), ''),
       trim(sale_date, (FROM white_space)) AS sale_date,
       nullif(array_to_string(list_transform(
           regexp_extract_all(
               trim(COLUMNS(['branch', 'province', 'region', 'product_name', 'category']), (FROM white_space)),
               '\pL+|\PL'),
           lambda run: upper(run[1]) || lower(run[2:])), ''), '')
FROM store_logs s
QUALIFY line_no = min(line_no) OVER (PARTITION BY coalesce(s.sale_id, ''))
