-- The fact after all batches were applied in ascending order.
SELECT * EXCLUDE (line_no, order_datetime)
FROM stored_offers
QUALIFY source_batch = max(source_batch) OVER (PARTITION BY order_id)
