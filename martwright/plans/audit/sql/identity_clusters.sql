WITH RECURSIVE uses AS (
    SELECT DISTINCT *
    FROM (SELECT trim(customer_id, (FROM white_space)) AS id,
                 nullif(lower(trim(customer_email, (FROM white_space))), '') AS email
          FROM audit_transactions)
    WHERE id != ''
), links AS (
    SELECT DISTINCT a.id, b.id AS neighbour FROM uses a JOIN uses b USING (email)
), reached(id, origin) AS (
    SELECT id, id FROM uses
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (id) WHERE origin < neighbour
), members AS (
    SELECT id, min(origin) AS cluster_id FROM reached GROUP BY id
)
SELECT id AS customer_id, cluster_id, cluster_size, email_count
FROM members JOIN (
    SELECT cluster_id, count(DISTINCT id) AS cluster_size, count(DISTINCT email) AS email_count
    FROM members JOIN uses USING (id)
    GROUP BY cluster_id
) USING (cluster_id)
