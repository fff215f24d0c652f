SELECT
  timezone('UTC', date_trunc('month', timezone('UTC', pickup_datetime))) AS revenue_month,
  taxi_type, pickup_locationid, pickup_borough, pickup_zone, pickup_service_zone,
  count(*) AS total_trips,
  CAST(sum(passenger_count) AS BIGINT) AS total_passengers,
  CAST(sum(CAST(trip_distance AS DECIMAL(24,9))) AS DOUBLE) AS total_distance_miles,
  CAST(sum(CAST(trip_distance AS DECIMAL(24,9))) AS DOUBLE) / count(trip_distance) AS avg_distance_miles,
  avg(trip_duration_minutes) AS avg_duration_minutes,
  CAST(sum(CAST(fare_amount AS DECIMAL(24,9))) AS DOUBLE) AS total_fare,
  CAST(sum(CAST(tip_amount AS DECIMAL(24,9))) AS DOUBLE) AS total_tips,
  CAST(sum(CAST(tolls_amount AS DECIMAL(24,9))) AS DOUBLE) AS total_tolls,
  CAST(sum(CAST(total_amount AS DECIMAL(24,9))) AS DOUBLE) AS total_revenue,
  CAST(sum(CAST(total_amount AS DECIMAL(24,9))) AS DOUBLE) / count(total_amount) AS avg_revenue_per_trip,
  CAST(sum(CAST(tip_pct AS DECIMAL(24,2))) AS DOUBLE) / count(tip_pct) AS avg_tip_pct,
  count(*) FILTER (WHERE payment_type = 1) AS credit_card_trips,
  count(*) FILTER (WHERE payment_type = 2) AS cash_trips
FROM fact
GROUP BY ALL
