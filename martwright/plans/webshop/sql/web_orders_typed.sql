-- The first row of each web order, with typed values and tidy labels.
SELECT line_no, order_id,
       nullif(nullif(customer_name, ''), 'Unknown') AS customer_name,
       nullif(lower(email), '') AS email,
       coalesce(nullif(product, ''), 'Unknown') AS product_name,
       coalesce(nullif(category, ''), 'Unknown') AS category,
       CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}|[A-Za-z]{3} \d\d?, \d{4}')
             AND NOT contains(order_date, '0000')
            THEN try_strptime(order_date, ['%Y-%m-%d', '%d/%m/%Y', '%b %d, %Y'])::DATE END AS order_date,
       CASE WHEN regexp_full_match(quantity, '[+-]?(\d+\.?\d*|\.\d+)')
            THEN try_cast(regexp_replace(quantity, '\..*', '.0') AS INT) END AS quantity,
       try_cast(unit_price AS DECIMAL(18, 2)) AS unit_price,
       try_cast(amount AS DECIMAL(38, 2)) AS amount
FROM (
    SELECT line_no, order_id,
           trim(COLUMNS(['email', 'order_date', 'quantity']), (FROM white_space)),
           regexp_extract(regexp_replace(COLUMNS(['unit_price', 'amount']), '[^0-9.-]', '', 'g'),
                          '^(-?(\d+\.?\d{0,3}|\.\d{1,3}))\d*$', 1),
           array_to_string(list_transform(
               regexp_extract_all(trim(regexp_replace(
                   COLUMNS(['customer_name', 'product', 'category']), '[\s\v\x85\pZ]+', ' ', 'g')), '[^ -]+|[ -]'),
               lambda piece: CASE
                   WHEN regexp_matches(piece, '\p{Nd}')
                     OR upper(piece) IN ('USB', 'HD', 'SSD', 'TB', 'GB', 'PC', 'TV', 'LED', 'HDMI') THEN upper(piece)
                   ELSE upper(piece[1]) || lower(piece[2:]) END), '')
    FROM web_order_texts
    QUALIFY line_no = min(line_no) OVER (PARTITION BY order_id)
)
