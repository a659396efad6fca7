SELECT coalesce(sum(COLUMNS('rows_(read|valid|rejected|duplicated)')), 0)::BIGINT,
       (SELECT count(*) FROM current_orders) AS fact_rows_current,
       (SELECT coalesce(sum(net_amount), 0) FROM current_orders) AS total_net_sales
FROM run_log_replay
