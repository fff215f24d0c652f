SELECT t.*, z.Zone AS pickup_zone, z.Borough AS pickup_borough
FROM yellow_trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
