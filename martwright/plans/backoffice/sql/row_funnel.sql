SELECT count(*) AS rows_read, count(*) FILTER (NOT is_first) AS rows_duplicated,
       count(*) FILTER (is_first AND outcome = 'rejected') AS rows_rejected,
       count(*) FILTER (is_first AND outcome = 'filtered') AS rows_filtered,
       count(*) FILTER (is_first AND outcome = 'orphaned') AS rows_orphaned,
       count(*) FILTER (is_first AND outcome = 'loaded') AS rows_loaded,
       coalesce(sum(sales_amount) FILTER (is_first AND outcome = 'loaded'), 0) AS total_sales
FROM erp_verdicts
