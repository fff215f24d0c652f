SELECT CAST(NULL AS VARCHAR) AS key,
  CAST(json_object(
    'lpep_pickup_datetime', coalesce(strftime(timezone('UTC', tpep_pickup_datetime), '%Y-%m-%d %H:%M:%S'), ''),
    'lpep_dropoff_datetime', coalesce(strftime(timezone('UTC', tpep_dropoff_datetime), '%Y-%m-%d %H:%M:%S'), ''),
    'PULocationID', coalesce(CAST(PULocationID AS VARCHAR), ''),
    'DOLocationID', coalesce(CAST(DOLocationID AS VARCHAR), ''),
    'passenger_count', coalesce(CAST(passenger_count AS VARCHAR), ''),
    'trip_distance', coalesce(CAST(trip_distance AS VARCHAR), ''),
    'tip_amount', coalesce(CAST(tip_amount AS VARCHAR), '')) AS VARCHAR) AS value
FROM yellow_trips
