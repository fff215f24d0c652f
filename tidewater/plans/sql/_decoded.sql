SELECT msg_id,
  value->>'lpep_pickup_datetime' AS lpep_pickup_datetime,
  value->>'lpep_dropoff_datetime' AS lpep_dropoff_datetime,
  value->>'PULocationID' AS PULocationID,
  value->>'DOLocationID' AS DOLocationID,
  value->>'passenger_count' AS passenger_count,
  value->>'trip_distance' AS trip_distance,
  value->>'tip_amount' AS tip_amount,
  timezone('UTC', try_strptime(value->>'lpep_dropoff_datetime', '%Y-%m-%d %H:%M:%S')) AS event_time
FROM green_ride_messages
WHERE json_valid(value) AND json_type(value) = 'OBJECT'
