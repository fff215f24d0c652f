SELECT CAST(date_trunc('month', timezone('UTC', pickup_datetime)) AS DATE) AS pickup_month, payment_type_description,
  count(*) AS trips,
  CAST(sum(CAST(total_amount AS DECIMAL(24,9))) AS DOUBLE) AS total_revenue,
  CAST(sum(CAST(fare_amount AS DECIMAL(24,9))) AS DOUBLE) / count(fare_amount) AS avg_fare
FROM stg GROUP BY ALL
