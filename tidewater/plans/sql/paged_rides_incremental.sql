SELECT * FROM ride_records WHERE trip_pickup_date_time >= TIMESTAMPTZ '2009-06-01 00:00:00+00'
