-- The record that each page is archived as.
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(page_id = stored_by, 'response', 'revisit') AS record_type, nullif(stored_by, page_id) AS refers_to
FROM (
    SELECT *, if(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY payload), page_id) AS stored_by
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
