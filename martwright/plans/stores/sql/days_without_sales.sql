SELECT full_date + 1 AS first_day, next_date - 1 AS last_day, (next_date - full_date - 1)::INT AS day_count
FROM (SELECT full_date, lead(full_date) OVER (ORDER BY full_date) AS next_date FROM build_date_dimension)
WHERE day_count > 0
