WITH t AS (
  SELECT (CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END) > 0
     AND (CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END) > 0
     AND round((epoch(tpep_dropoff_datetime)::BIGINT - epoch(tpep_pickup_datetime)::BIGINT) / 60.0, 2) > 0
     AND round((epoch(tpep_dropoff_datetime)::BIGINT - epoch(tpep_pickup_datetime)::BIGINT) / 60.0, 2) < 300 AS ok
  FROM yellow_trips)
SELECT count(*) AS total_rows, count(*) FILTER (WHERE ok) AS valid_rows,
       count(*) - count(*) FILTER (WHERE ok) AS dropped_rows
FROM t
