-- Standardised and flagged transactions without duplicates, before capping.
SELECT min(line_no) AS line_no, * EXCLUDE (line_no)
FROM (SELECT line_no, nullif(COLUMNS(['transaction_id', 'customer_id', 'customer_name', 'is_promotion']), ''),
             load_timestamp, quantity, unit_price, discount_rate, transaction_amount
      FROM audit_transactions)
JOIN standardize_labels USING (line_no)
JOIN resolve_ambiguous_date USING (line_no)
JOIN business_rule_flags USING (line_no)
GROUP BY ALL
