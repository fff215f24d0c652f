SELECT pickup_locationid, dropoff_locationid, count(*) AS trips,
  CAST(sum(CAST(trip_distance AS DECIMAL(24,9))) AS DOUBLE) / count(trip_distance) AS avg_distance,
  CAST(sum(CAST(total_amount AS DECIMAL(24,9))) AS DOUBLE) / count(total_amount) AS avg_revenue
FROM fact GROUP BY ALL
