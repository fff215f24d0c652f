SELECT CAST(LocationID AS INTEGER) AS locationid, Borough AS borough, Zone AS zone,
       replace(service_zone, 'Boro', 'Green') AS service_zone
FROM taxi_zones
