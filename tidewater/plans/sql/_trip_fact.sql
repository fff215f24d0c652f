SELECT
  s.tripid, s.vendorid, 'Yellow' AS taxi_type, s.ratecodeid, s.pickup_datetime, s.dropoff_datetime,
  CAST(trunc((epoch_us(s.dropoff_datetime) - epoch_us(s.pickup_datetime)) / 60000000.0) AS BIGINT) AS trip_duration_minutes,
  s.pickup_locationid, pz.Borough AS pickup_borough, pz.Zone AS pickup_zone,
  replace(pz.service_zone, 'Boro', 'Green') AS pickup_service_zone,
  s.dropoff_locationid, dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone,
  replace(dz.service_zone, 'Boro', 'Green') AS dropoff_service_zone,
  s.store_and_fwd_flag, s.passenger_count, s.trip_distance, s.trip_type, s.payment_type, s.payment_type_description,
  s.fare_amount, s.extra, s.mta_tax, s.tip_amount, s.tolls_amount, s.improvement_surcharge, s.congestion_surcharge,
  s.airport_fee, s.total_amount,
  -- 100 x tip / fare rounded half away from zero to 2 decimals, in exact integer arithmetic on nano-units.
  CASE WHEN s.fare_amount > 0
       THEN sign(CAST(round(s.tip_amount * 1e9) AS HUGEINT))
            * ((2 * abs(CAST(round(s.tip_amount * 1e9) AS HUGEINT)) * 10000 + CAST(round(s.fare_amount * 1e9) AS HUGEINT))
               // (2 * CAST(round(s.fare_amount * 1e9) AS HUGEINT))) / 100.0
       WHEN s.fare_amount IS NOT NULL THEN 0.0 END AS tip_pct
FROM stg s
JOIN taxi_zones pz ON s.pickup_locationid = pz.LocationID
JOIN taxi_zones dz ON s.dropoff_locationid = dz.LocationID
WHERE s.trip_distance > 0 AND s.fare_amount > 0 AND s.passenger_count > 0
