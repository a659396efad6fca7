SELECT customer_id, coalesce(nullif(name, ''), 'Unknown') AS name,
       CASE WHEN province = '' THEN 'Unknown'
            WHEN lower(province) IN ('chonburi', 'chon buri', 'ชลบุรี') THEN 'Chonburi'
            WHEN lower(province) IN ('bangkok', 'bkk', 'กรุงเทพฯ') THEN 'Bangkok'
            WHEN lower(province) IN ('rayong', 'ระยอง') THEN 'Rayong'
            WHEN lower(province) IN ('chanthaburi', 'chantaburi', 'จันทบุรี') THEN 'Chanthaburi'
            ELSE array_to_string(list_transform(
                regexp_extract_all(province, '\pL+|\PL'), lambda run: upper(run[1]) || lower(run[2:])), '')
       END AS province,
       coalesce(nullif(lower(email), ''), 'Unknown') AS email
FROM (SELECT line_no, trim(coalesce(COLUMNS(* EXCLUDE (line_no)), ''), (FROM white_space)) FROM crm_customers)
QUALIFY line_no = min(line_no) OVER (PARTITION BY customer_id)
