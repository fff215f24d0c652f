SELECT CAST(hour(timezone('UTC', tpep_pickup_datetime)) AS INTEGER) AS pickup_hour, count(*) AS trips
FROM yellow_trips GROUP BY 1
