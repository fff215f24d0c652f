SELECT z.Borough AS pickup_borough, count(*) AS trips,
  CAST(round(sum(CAST(CASE WHEN isnan(t.total_amount) THEN NULL ELSE t.total_amount END AS DECIMAL(24,9))), 2) AS DOUBLE) AS total_revenue,
  CAST(round(sum(CAST(CASE WHEN isnan(t.fare_amount) THEN NULL ELSE t.fare_amount END AS DECIMAL(24,9)))
             / count(CASE WHEN isnan(t.fare_amount) THEN NULL ELSE t.fare_amount END), 2) AS DOUBLE) AS avg_fare
FROM yellow_trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID
WHERE z.Borough IS NOT NULL GROUP BY 1
