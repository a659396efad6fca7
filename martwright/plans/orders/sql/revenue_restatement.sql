SELECT batch_no, (date_key // 100)::INT AS year_month, sum(added) AS net_added, sum(removed) AS net_removed,
       sum(sum(added - removed)) OVER (PARTITION BY year_month ORDER BY batch_no) AS net_after
FROM (
    SELECT source_batch AS batch_no, date_key, net_amount AS added, 0 AS removed FROM stored_offers
    UNION ALL
    SELECT lead(source_batch) OVER (PARTITION BY order_id ORDER BY source_batch), date_key, 0, net_amount
    FROM stored_offers
)
WHERE batch_no IS NOT NULL
GROUP BY batch_no, year_month
