SELECT CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) AS pickup_date, count(*) AS trips
FROM yellow_trips GROUP BY 1
