SELECT flag_name, count(*) FILTER (is_set) AS flagged, count(*) FILTER (is_set AND NOT is_regular) AS flagged_promotion,
       count(*) FILTER (is_set AND is_regular) AS flagged_other,
       100.0::DOUBLE * flagged / nullif(count(is_set), 0) AS flagged_pct
FROM unnest(['customer_email_was_missing', 'province_was_missing', 'order_date_was_imputed', 'quantity_was_invalid',
             'accuracy_flag', 'order_status_was_invalid', 'outlier_flag_before_capping', 'late_load']) AS f(flag_name)
LEFT JOIN (
    UNPIVOT capped_transactions ON COLUMNS('_was_|_flag|late_load') INTO NAME flag_name VALUE is_set
) USING (flag_name)
GROUP BY flag_name
