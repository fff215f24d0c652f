SELECT VendorID, count(*) AS trips,
  CAST(round(sum(CAST(CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END AS DECIMAL(24,9)))
             / count(CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END), 2) AS DOUBLE) AS avg_fare,
  CAST(round(sum(CAST(CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS DECIMAL(24,9)))
             / count(CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END), 2) AS DOUBLE) AS avg_distance
FROM yellow_trips GROUP BY 1
