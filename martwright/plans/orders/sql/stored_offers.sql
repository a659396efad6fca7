-- The offers that get stored when the batches are applied in ascending order.
SELECT *
FROM batch_offers o
WHERE NOT EXISTS (
    FROM batch_offers e
    WHERE e.order_id = o.order_id AND e.source_batch < o.source_batch AND e.updated_at >= o.updated_at
)
