SELECT table_name, layout, count(*) AS row_count, first(date_text ORDER BY line_no) AS example
FROM (
    SELECT *, regexp_replace(regexp_replace(
        trim(coalesce(date_text, ''), (FROM white_space)), '[0-9]', '9', 'g'), '[A-Za-z]', 'A', 'g') AS layout
    FROM feed_rows
)
GROUP BY table_name, layout
