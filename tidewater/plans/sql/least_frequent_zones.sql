WITH c AS (
  SELECT z.Zone AS zone, count(*) AS trips
  FROM yellow_trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID
  WHERE z.Zone IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY trips, zone COLLATE "C") AS INTEGER) AS rank_no, zone, trips
FROM c QUALIFY rank_no <= 10
