SELECT VendorID AS vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       RatecodeID AS ratecodeid, store_and_fwd_flag, PULocationID AS pulocationid, DOLocationID AS dolocationid,
       payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge, Airport_fee AS airport_fee
FROM yellow_trips
WHERE tpep_pickup_datetime IS NOT NULL AND NOT isnan(fare_amount) AND fare_amount >= 0
