-- Every order row, typed and given the first rule that it breaks.
WITH texts AS (
    SELECT line_no, batch_no,
           trim(coalesce(COLUMNS('_id|order_datetime|updated_at|payment_method|sales_channel'), ''),
                (FROM white_space)),
           regexp_extract(
               trim(regexp_replace(COLUMNS('quantity|unit_price|discount_pct'), '[A-Za-z฿]', '', 'g'),
                    (FROM white_space)),
               '^[+-]?(\d+\.?\d*|\.\d+)$')
    FROM order_batches
), typed AS (
    SELECT line_no, batch_no, order_id, customer_id, product_id,
           CASE WHEN regexp_full_match(COLUMNS('order_datetime|updated_at'),
                                       '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                 AND COLUMNS('order_datetime|updated_at') NOT LIKE '0000%'
                THEN try_cast(COLUMNS('order_datetime|updated_at') AS TIMESTAMP) END,
           coalesce(t.quantity != '' AND NOT regexp_matches(t.quantity, '\.\d*[1-9]'), false) AS is_whole,
           try_cast(regexp_replace(quantity, '\..*', '.0') AS INT) AS quantity,
           try_cast(regexp_replace(unit_price, '(\.\d{3})\d+', '\1') AS DECIMAL(18, 2)) AS unit_price,
           try_cast(regexp_replace(discount_pct, '(\.\d{5})\d+', '\1') AS DECIMAL(9, 4)) AS discount_pct,
           CASE lower(payment_method) WHEN 'cash' THEN 'Cash' WHEN 'credit card' THEN 'Credit Card'
                WHEN 'bank transfer' THEN 'Bank Transfer' WHEN 'promptpay' THEN 'PromptPay' END AS payment_method,
           CASE lower(sales_channel) WHEN 'store' THEN 'Store' WHEN 'marketplace' THEN 'Marketplace'
                WHEN 'online' THEN 'Online' WHEN 'e-commerce' THEN 'Online' END AS sales_channel
    FROM texts t
)
SELECT * EXCLUDE (is_whole), CASE
    WHEN order_id = '' THEN 'MISSING_ORDER_ID'
    WHEN order_datetime IS NULL THEN 'INVALID_ORDER_DATETIME'
    WHEN customer_id IN ('', 'nan') THEN 'MISSING_CUSTOMER_ID'
    WHEN customer_id NOT IN (SELECT customer_id FROM customer_exports) THEN 'CUSTOMER_NOT_FOUND'
    WHEN product_id IN ('', 'nan') THEN 'MISSING_PRODUCT_ID'
    WHEN product_id NOT IN (SELECT product_id FROM product_exports) THEN 'PRODUCT_NOT_FOUND'
    WHEN NOT is_whole THEN 'INVALID_QUANTITY_TYPE'
    WHEN coalesce(quantity, 0) NOT BETWEEN 1 AND 20 THEN 'QUANTITY_OUT_OF_RANGE'
    WHEN coalesce(unit_price, 0) <= 0 THEN 'INVALID_UNIT_PRICE'
    WHEN coalesce(discount_pct, -1) NOT BETWEEN 0 AND 100 THEN 'INVALID_DISCOUNT_PCT'
    WHEN payment_method IS NULL THEN 'INVALID_PAYMENT_METHOD'
    WHEN sales_channel IS NULL THEN 'INVALID_SALES_CHANNEL'
    WHEN updated_at IS NULL THEN 'INVALID_UPDATED_AT' END AS reason_code
FROM typed
