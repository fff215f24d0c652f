SELECT * FROM yellow_trips
WHERE CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) = DATE '2024-03-15'
