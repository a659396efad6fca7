SELECT if(turn = 1, 1, turn + 1) AS run_id, batch_no, 'success' AS status, rows_read, rows_valid, rows_rejected,
       rows_duplicated, rows_loaded, fact_rows_after
FROM batch_counters
UNION ALL
SELECT 2, batch_no, 'success', rows_read, rows_valid, rows_rejected, rows_duplicated, 0, fact_rows_after
FROM batch_counters
WHERE turn = 1
