WITH names AS (
    SELECT lower(trim(regexp_replace(customer_name, '[\s\v\x85\pZ]+', ' ', 'g'))) AS name, count(*) AS uses
    FROM audit_transactions
    GROUP BY 1
    HAVING name != ''
), deletions AS (
    SELECT name, place, name[:place - 1] || name[place + 1:] AS rest
    FROM (SELECT name, unnest(generate_series(1, length(name))) AS place FROM names)
), pairs AS (
    SELECT a.name AS name_a, b.name AS name_b
    FROM deletions a JOIN deletions b USING (place, rest)
    WHERE a.name < b.name
    UNION
    SELECT least(name, rest), greatest(name, rest) FROM deletions WHERE rest IN (SELECT name FROM names)
)
SELECT name_a, name_b, a.uses AS rows_a, b.uses AS rows_b
FROM pairs JOIN names a ON a.name = name_a JOIN names b ON b.name = name_b
