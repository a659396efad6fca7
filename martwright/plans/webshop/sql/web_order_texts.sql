-- Web orders with empty text and missing-value markers as null.
SELECT line_no,
       CASE WHEN COLUMNS(* EXCLUDE (line_no)) NOT IN (
           '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None',
           'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
       ) THEN COLUMNS(* EXCLUDE (line_no)) END
FROM web_orders
