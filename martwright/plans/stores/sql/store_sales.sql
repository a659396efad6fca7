-- The first row of each sale, tidied and priced, with missing regions filled.
SELECT line_no, sale_id, store_code, branch, province, product_name, category, quantity, unit_price, discount_percent,
       coalesce(region, CASE WHEN province IS NOT NULL
                             THEN arg_min(region, line_no) OVER (PARTITION BY province) END) AS region,
       CASE WHEN regexp_full_match(sale_date, '\d{4}-\d\d?-\d\d?|\d\d?-[A-Za-z]{3}-\d{4}|\d\d?/\d\d?/\d{4}')
             AND NOT contains(sale_date, '0000')
            THEN try_strptime(sale_date, ['%Y-%m-%d', '%d-%b-%Y', '%d/%m/%Y'])::DATE END AS sale_date,
       round(quantity * unit_price::DECIMAL(38, 2) * (1 - discount_percent * 0.01), 2)::DECIMAL(38, 2) AS total_amount
FROM store_sales_tidy
