SELECT CAST(hour(timezone('UTC', pickup_datetime)) AS INTEGER) AS pickup_hour, pickup_borough, count(*) AS trips,
  avg(trip_duration_minutes) AS avg_duration_minutes
FROM fact GROUP BY ALL
