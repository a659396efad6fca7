SELECT *, count(customer_name) OVER (PARTITION BY customer_email) AS spelling_count
FROM (
    SELECT DISTINCT s.customer_email, nullif(customer_name, '') AS customer_name
    FROM audit_transactions JOIN standardize_labels s USING (line_no)
)
QUALIFY spelling_count > 1
