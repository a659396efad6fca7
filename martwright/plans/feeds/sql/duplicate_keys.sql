SELECT table_name, key_value, count(*) AS copies
FROM feed_rows
GROUP BY table_name, key_value
HAVING count(*) > 1
