SELECT
  md5(concat_ws('-',
      coalesce(CAST(VendorID AS VARCHAR), '_tw_null_'),
      coalesce(strftime(timezone('UTC', tpep_pickup_datetime), '%Y-%m-%d %H:%M:%S'), '_tw_null_'),
      coalesce(strftime(timezone('UTC', tpep_dropoff_datetime), '%Y-%m-%d %H:%M:%S'), '_tw_null_'))) AS tripid,
  CAST(round(CAST(VendorID AS DOUBLE)) AS BIGINT) AS vendorid,
  CAST(round(CASE WHEN isnan(RatecodeID) THEN NULL ELSE RatecodeID END) AS BIGINT) AS ratecodeid,
  CAST(PULocationID AS BIGINT) AS pickup_locationid,
  CAST(DOLocationID AS BIGINT) AS dropoff_locationid,
  tpep_pickup_datetime AS pickup_datetime,
  tpep_dropoff_datetime AS dropoff_datetime,
  store_and_fwd_flag,
  CAST(round(CASE WHEN isnan(passenger_count) THEN NULL ELSE passenger_count END) AS BIGINT) AS passenger_count,
  CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS trip_distance,
  CAST(1 AS BIGINT) AS trip_type,
  CAST(payment_type AS BIGINT) AS payment_type,
  CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute'
       WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'EMPTY' END AS payment_type_description,
  CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END AS fare_amount,
  CASE WHEN isnan(extra) THEN NULL ELSE extra END AS extra,
  CASE WHEN isnan(mta_tax) THEN NULL ELSE mta_tax END AS mta_tax,
  CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END AS tip_amount,
  CASE WHEN isnan(tolls_amount) THEN NULL ELSE tolls_amount END AS tolls_amount,
  CASE WHEN isnan(improvement_surcharge) THEN NULL ELSE improvement_surcharge END AS improvement_surcharge,
  CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS total_amount,
  coalesce(CASE WHEN isnan(congestion_surcharge) THEN NULL ELSE congestion_surcharge END, 0.0) AS congestion_surcharge,
  coalesce(CASE WHEN isnan(Airport_fee) THEN NULL ELSE Airport_fee END, 0.0) AS airport_fee
FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
  AND tpep_pickup_datetime < TIMESTAMPTZ '2024-07-01 00:00:00+00'
