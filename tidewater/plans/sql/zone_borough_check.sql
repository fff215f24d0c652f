SELECT * FROM (
  SELECT 'null_id' AS kind, CAST(NULL AS VARCHAR) AS value, count(*) AS count FROM taxi_zones WHERE LocationID IS NULL
  UNION ALL
  SELECT 'repeated_id', CAST(LocationID AS VARCHAR), count(*) FROM taxi_zones WHERE LocationID IS NOT NULL
  GROUP BY LocationID HAVING count(*) > 1
  UNION ALL
  SELECT 'null_borough', NULL, count(*) FROM taxi_zones WHERE Borough IS NULL
  UNION ALL
  SELECT 'bad_borough', Borough, count(*) FROM taxi_zones
  WHERE Borough IS NOT NULL AND Borough NOT IN ('Manhattan', 'Queens', 'Brooklyn', 'Bronx', 'Staten Island', 'EWR', 'Unknown')
  GROUP BY Borough)
WHERE count > 0
