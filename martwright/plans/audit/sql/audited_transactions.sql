SELECT line_no, transaction_id, customer_id, customer_name, customer_email, gender, province, order_date,
       load_timestamp, payment_method, order_status, is_promotion, quantity, unit_price, discount_rate,
       capped_amount::DOUBLE AS transaction_amount, customer_email_was_missing, province_was_missing,
       order_date_parse_method, order_date_was_imputed, quantity_was_invalid, expected_amount, amount_diff,
       accuracy_flag, order_status_raw, order_status_was_invalid, outlier_flag_before_capping,
       t.transaction_amount AS transaction_amount_before_capping, load_delay_hours, late_load
FROM capped_transactions t
