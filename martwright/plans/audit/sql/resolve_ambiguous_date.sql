WITH groups AS (
    SELECT *, list_transform(string_split(written, '-'), lambda part: try_cast(part AS INT)) AS n
    FROM (SELECT line_no, load_timestamp, replace(trim(order_date, (FROM white_space)), '/', '-') AS written
          FROM audit_transactions)
), methods AS (
    SELECT *, CASE
        WHEN contains(written, '0000') THEN NULL
        WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d') THEN 'iso_format'
        WHEN NOT regexp_full_match(written, '\d\d-\d\d-\d{4}') THEN NULL
        WHEN n[1] > 12 THEN 'dmy_unambiguous'
        WHEN n[2] > 12 THEN 'mdy_unambiguous'
        WHEN load_timestamp IS NULL THEN 'dmy_resolved_by_load_ts_no_load_ts'
        WHEN abs(epoch_us(try_strptime(written, '%d-%m-%Y')) - epoch_us(load_timestamp))
          <= abs(epoch_us(try_strptime(written, '%m-%d-%Y')) - epoch_us(load_timestamp)) THEN 'dmy_resolved_by_load_ts'
        ELSE 'mdy_resolved_by_load_ts' END AS method
    FROM groups
), readings AS (
    SELECT *, CASE left(method, 3) WHEN 'iso' THEN try_strptime(written, '%Y-%m-%d')
                                   WHEN 'dmy' THEN try_strptime(written, '%d-%m-%Y')
                                   WHEN 'mdy' THEN try_strptime(written, '%m-%d-%Y') END AS reading
    FROM methods
)
SELECT line_no, coalesce(reading, load_timestamp)::DATE AS order_date,
       if(reading IS NULL, 'imputed_from_load_timestamp', method) AS order_date_parse_method,
       reading IS NULL AS order_date_was_imputed,
       (epoch_us(load_timestamp) - epoch_us(order_date::TIMESTAMP)) / 1e6 / 3600 AS load_delay_hours,
       coalesce(load_delay_hours > 24, false) AS late_load
FROM readings
