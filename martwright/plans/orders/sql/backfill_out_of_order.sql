SELECT * EXCLUDE (line_no, order_datetime)
FROM batch_offers
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, source_batch DESC) = 1
