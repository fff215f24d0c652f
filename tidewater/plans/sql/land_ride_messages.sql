SELECT msg_id, event_time,
  timezone('UTC', try_strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S')) AS pickup_time,
  CASE WHEN regexp_matches(PULocationID, '^\s*[-+]?[0-9]+\s*$') THEN TRY_CAST(trim(PULocationID) AS BIGINT) END AS pu_location_id,
  CASE WHEN regexp_matches(DOLocationID, '^\s*[-+]?[0-9]+\s*$') THEN TRY_CAST(trim(DOLocationID) AS BIGINT) END AS do_location_id,
  CASE WHEN regexp_matches(passenger_count, '^\s*[-+]?[0-9]+\s*$') THEN TRY_CAST(trim(passenger_count) AS INTEGER) END AS passenger_count,
  CASE WHEN regexp_matches(trip_distance, '^\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$') THEN TRY_CAST(trim(trip_distance) AS DOUBLE) END AS trip_distance,
  CASE WHEN regexp_matches(tip_amount, '^\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$') THEN TRY_CAST(trim(tip_amount) AS DOUBLE) END AS tip_amount
FROM decoded WHERE event_time IS NOT NULL
