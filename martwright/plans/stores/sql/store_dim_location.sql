SELECT row_number() OVER (ORDER BY min(line_no)) AS location_key, store_code, branch, province, region
FROM store_sales
GROUP BY store_code, branch, province, region
