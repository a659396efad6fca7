SELECT order_id, product_id, unit_price, low::DOUBLE AS lower_fence, high::DOUBLE AS upper_fence,
       if(unit_price < low, 'low', 'high') AS side
FROM current_orders JOIN (
    SELECT product_id,
           v[(n - 1) // 4 + 1] + (v[(n + 2) // 4 + 1] - v[(n - 1) // 4 + 1]) * ((n - 1) % 4) * 0.25 AS q1,
           v[(3 * n - 3) // 4 + 1] + (v[3 * n // 4 + 1] - v[(3 * n - 3) // 4 + 1]) * ((3 * n - 3) % 4) * 0.25 AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM (SELECT product_id, list(unit_price::DECIMAL(38, 2) ORDER BY unit_price) AS v, count(*) AS n
          FROM current_orders GROUP BY product_id)
) USING (product_id)
WHERE unit_price NOT BETWEEN low AND high
