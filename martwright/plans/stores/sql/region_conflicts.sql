SELECT *, arg_min(region, first_line_no) OVER (PARTITION BY province) AS filled_region
FROM (
    SELECT province, region, count(*) AS sale_count, min(line_no) AS first_line_no
    FROM store_sales_tidy
    WHERE province IS NOT NULL
    GROUP BY province, region
)
QUALIFY count(*) OVER (PARTITION BY province) > 1 OR region IS NULL
