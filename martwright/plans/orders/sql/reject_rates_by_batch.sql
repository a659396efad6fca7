SELECT batch_no, code AS reason_code, count(*) FILTER (v.reason_code = code) AS rejected, count(*) AS rows_read,
       rejected / rows_read AS reject_rate,
       lag(rejected / rows_read) OVER (PARTITION BY code ORDER BY batch_no) AS previous_rate
FROM reason_codes v JOIN (SELECT DISTINCT reason_code AS code FROM reason_codes) ON code IS NOT NULL
GROUP BY batch_no, code
