SELECT * FROM yellow_trips WHERE tpep_pickup_datetime IS NULL
