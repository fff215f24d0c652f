WITH r AS (
  SELECT 'pickup' AS role, PULocationID AS locationid FROM stg_raw
  UNION ALL
  SELECT 'dropoff' AS role, DOLocationID AS locationid FROM stg_raw)
SELECT role, locationid, count(*) AS trips FROM r
WHERE locationid IS NOT NULL AND locationid NOT IN (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL)
GROUP BY ALL
