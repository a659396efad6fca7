WITH choices AS (
    SELECT first(net ORDER BY line_no) AS first_net, last(net ORDER BY line_no) AS last_net,
           last(net ORDER BY updated_at, line_no) AS latest_net
    FROM (SELECT *, round(quantity * unit_price::DECIMAL(38, 2) * (1 - discount_pct * 0.01), 2) AS net
          FROM order_verdicts
          WHERE reason_code IS NULL)
    GROUP BY order_id
)
SELECT 'first' AS policy, count(*) AS order_count, coalesce(sum(first_net), 0) AS net_sales,
       count(*) FILTER (first_net != latest_net) AS orders_unlike_latest
FROM choices
UNION ALL
SELECT 'last', count(*), coalesce(sum(last_net), 0), count(*) FILTER (last_net != latest_net) FROM choices
UNION ALL
SELECT 'latest', count(*), coalesce(sum(latest_net), 0), 0 FROM choices
