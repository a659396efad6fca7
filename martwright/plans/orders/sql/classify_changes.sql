SELECT line_no, batch_no, order_id,
       CASE WHEN line_no NOT IN (SELECT line_no FROM batch_offers) THEN 'duplicate'
            WHEN line_no NOT IN (SELECT line_no FROM stored_offers) THEN 'stale'
            WHEN stored_updated_at IS NULL THEN 'new'
            ELSE 'newer' END AS outcome,
       stored_updated_at
FROM (
    SELECT *, (SELECT max(s.updated_at) FROM stored_offers s
               WHERE s.order_id = v.order_id AND s.source_batch < v.batch_no) AS stored_updated_at
    FROM order_verdicts v
    WHERE reason_code IS NULL
)
