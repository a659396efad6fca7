SELECT DISTINCT date_key, order_datetime::DATE AS full_date, day(full_date)::INT AS day, month(full_date)::INT AS month,
       quarter(full_date)::INT AS quarter, year(full_date)::INT AS year
FROM batch_offers
