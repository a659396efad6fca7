-- Every catalogue row with its structs flattened and its price as a number.
SELECT line_no, product_id, product_name, category.name AS category_name,
       try_cast(regexp_extract(regexp_replace(pricing.price, '[^0-9.-]', '', 'g'),
                               '^(-?(\d+\.?\d{0,3}|\.\d{1,3}))\d*$', 1) AS DECIMAL(18, 2)) AS pricing_price
FROM catalog_products
