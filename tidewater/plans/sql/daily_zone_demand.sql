SELECT CAST(timezone('UTC', pickup_datetime) AS DATE) AS pickup_date, pickup_locationid, count(*) AS trips,
  CAST(sum(CAST(total_amount AS DECIMAL(24,9))) AS DOUBLE) AS total_revenue,
  CAST(sum(CAST(trip_distance AS DECIMAL(24,9))) AS DOUBLE) / count(trip_distance) AS avg_distance
FROM fact GROUP BY ALL
