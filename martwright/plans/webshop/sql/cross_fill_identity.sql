SELECT line_no, order_id,
       coalesce(own_name, donor_name, 'Unknown') AS customer_name,
       coalesce(own_email, donor_email, coalesce(nullif(slug, ''), md5(own_name)) || '@unknown.local') AS email,
       CASE WHEN own_email IS NOT NULL THEN 'given'
            WHEN donor_email IS NOT NULL THEN 'donor'
            ELSE 'placeholder' END AS email_source,
       own_name IS NULL AND donor_name IS NOT NULL AS name_filled
FROM (
    SELECT line_no, order_id, customer_name AS own_name, email AS own_email,
           (SELECT arg_min(d.email, d.line_no) FROM web_orders_typed d
            WHERE d.customer_name = o.customer_name AND d.email IS NOT NULL) AS donor_email,
           (SELECT arg_min(d.customer_name, d.line_no) FROM web_orders_typed d
            WHERE d.email = o.email AND d.customer_name IS NOT NULL) AS donor_name,
           trim(regexp_replace(lower(coalesce(customer_name, 'Unknown')), '[^a-z0-9]+', '.', 'g'), '.') AS slug
    FROM web_orders_typed o
)
