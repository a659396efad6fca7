-- The run log's counters for one ascending pass, with the table sizes after each batch.
SELECT row_number() OVER (ORDER BY batch_no) AS turn, batch_no, count(*) AS rows_read, count(outcome) AS rows_valid,
       count(reason_code) AS rows_rejected, count(*) FILTER (outcome = 'duplicate') AS rows_duplicated,
       count(*) FILTER (outcome IN ('new', 'newer')) AS rows_loaded,
       (sum(count(*) FILTER (outcome = 'new')) OVER (ORDER BY batch_no))::BIGINT AS fact_rows_after,
       (sum(count(reason_code)) OVER (ORDER BY batch_no))::BIGINT AS quarantine_rows_after
FROM reason_codes LEFT JOIN classify_changes USING (line_no, batch_no)
GROUP BY batch_no
