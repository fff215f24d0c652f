WITH v AS (
  SELECT CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS trip_distance,
         CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END AS fare_amount,
         CASE WHEN isnan(passenger_count) THEN NULL ELSE passenger_count END AS passenger_count
  FROM yellow_trips)
SELECT 'trip_distance' AS measure, count(trip_distance) AS n, avg(trip_distance) AS mean,
       stddev_samp(trip_distance) AS stddev, min(trip_distance) AS min_value, max(trip_distance) AS max_value FROM v
UNION ALL
SELECT 'fare_amount', count(fare_amount), avg(fare_amount), stddev_samp(fare_amount), min(fare_amount),
       max(fare_amount) FROM v
UNION ALL
SELECT 'passenger_count', count(passenger_count), avg(passenger_count), stddev_samp(passenger_count),
       min(passenger_count), max(passenger_count) FROM v
