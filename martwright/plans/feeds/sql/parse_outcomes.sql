WITH texts AS (
    SELECT *, trim(coalesce(content, ''), (FROM white_space)) AS written,
           if(table_name = 'order_batches', trim(regexp_replace(content, '[A-Za-z฿]', '', 'g'), (FROM white_space)),
              if(column_name = 'quantity', trim(content, (FROM white_space)),
                 regexp_replace(content, '[^0-9.-]', '', 'g'))) AS numeral
    FROM feed_cells
    WHERE table_name != 'audit_transactions' AND data_type = 'VARCHAR'
      AND regexp_matches(column_name, 'date|quantity|qty|price|amount|discount')
), verdicts AS (
    SELECT *, coalesce(CASE
        WHEN NOT contains(column_name, 'date') THEN regexp_full_match(numeral, '[+-]?(\d+\.?\d*|\.\d+)')
        WHEN table_name = 'order_batches' THEN
            regexp_full_match(written, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            AND year(try_cast(written AS TIMESTAMP)) > 0
        ELSE regexp_full_match(written, '\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}|' || CASE table_name
                 WHEN 'web_orders' THEN '[A-Za-z]{3} \d\d?, \d{4}'
                 WHEN 'store_logs' THEN '\d\d?-[A-Za-z]{3}-\d{4}'
                 ELSE '\d\d?-[A-Za-z]{3}-\d{4}|\d{4}/\d\d?/\d\d?' END)
             AND year(try_strptime(written, ['%d/%m/%Y', '%Y/%m/%d', '%Y-%m-%d', '%d-%b-%Y', '%b %d, %Y'])) > 0
        END, false) AS is_readable
    FROM texts
)
SELECT table_name, column_name, count(line_no) FILTER (is_readable) AS readable_count,
       count(line_no) FILTER (written = '') AS blank_count,
       count(line_no) FILTER (written != '' AND NOT is_readable) AS unreadable_count,
       arg_min(content, line_no::BIGINT) FILTER (written != '' AND NOT is_readable) AS first_unreadable
FROM verdicts
GROUP BY table_name, column_name
