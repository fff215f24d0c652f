WITH d AS (
  SELECT tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance,
         CAST(round(CAST(epoch(tpep_dropoff_datetime)::BIGINT - epoch(tpep_pickup_datetime)::BIGINT AS DECIMAL(20,0)) / 3600, 2) AS DOUBLE) AS trip_duration_hours
  FROM yellow_trips
  WHERE CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) = DATE '2024-03-15')
SELECT CAST(row_number() OVER (ORDER BY trip_duration_hours DESC NULLS LAST, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance) AS INTEGER) AS rank_no,
       tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, trip_duration_hours
FROM d
QUALIFY rank_no <= 5
