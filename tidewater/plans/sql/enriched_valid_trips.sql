WITH t AS (
  SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, PULocationID,
         DOLocationID, fare_amount, total_amount,
         CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) AS pickup_date,
         CAST(hour(timezone('UTC', tpep_pickup_datetime)) AS INTEGER) AS pickup_hour,
         CAST(round(CAST(epoch(tpep_dropoff_datetime)::BIGINT - epoch(tpep_pickup_datetime)::BIGINT AS DECIMAL(20,0)) / 60, 2) AS DOUBLE) AS trip_duration_min
  FROM yellow_trips)
SELECT * FROM t
WHERE (CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END) > 0
  AND (CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END) > 0
  AND trip_duration_min > 0 AND trip_duration_min < 300
