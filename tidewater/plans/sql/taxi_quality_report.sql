WITH zones AS (
  SELECT CAST(LocationID AS INTEGER) AS locationid, Borough AS borough FROM taxi_zones),
zone_ids AS (SELECT DISTINCT locationid FROM zones WHERE locationid IS NOT NULL),
checks AS (
  SELECT 'stg:tripid:not_null' AS check_name, 'warn' AS severity, count(*) FILTER (WHERE tripid IS NULL) AS failures FROM stg
  UNION ALL SELECT 'stg:pickup_datetime:not_null', 'error', count(*) FILTER (WHERE pickup_datetime IS NULL) FROM stg
  UNION ALL SELECT 'stg:dropoff_datetime:not_null', 'error', count(*) FILTER (WHERE dropoff_datetime IS NULL) FROM stg
  UNION ALL SELECT 'stg:tripid:unique', 'warn',
    (SELECT count(*) FROM (SELECT tripid FROM stg WHERE tripid IS NOT NULL GROUP BY tripid HAVING count(*) > 1))
  UNION ALL SELECT 'stg:vendorid:accepted', 'warn', count(DISTINCT vendorid) FILTER (WHERE vendorid NOT IN (1, 2)) FROM stg
  UNION ALL SELECT 'stg:pickup_locationid:relationship', 'warn',
    count(*) FILTER (WHERE pickup_locationid IS NOT NULL AND pickup_locationid NOT IN (SELECT locationid FROM zone_ids)) FROM stg
  UNION ALL SELECT 'stg:dropoff_locationid:relationship', 'warn',
    count(*) FILTER (WHERE dropoff_locationid IS NOT NULL AND dropoff_locationid NOT IN (SELECT locationid FROM zone_ids)) FROM stg
  UNION ALL SELECT 'zones:locationid:not_null', 'error', count(*) FILTER (WHERE locationid IS NULL) FROM zones
  UNION ALL SELECT 'zones:borough:not_null', 'error', count(*) FILTER (WHERE borough IS NULL) FROM zones
  UNION ALL SELECT 'zones:locationid:unique', 'error',
    (SELECT count(*) FROM (SELECT locationid FROM zones WHERE locationid IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'zones:borough:accepted', 'error', count(DISTINCT borough) FILTER (WHERE borough NOT IN
    ('Manhattan', 'Queens', 'Brooklyn', 'Bronx', 'Staten Island', 'EWR', 'Unknown')) FROM zones
  UNION ALL SELECT 'fact:tripid:not_null', 'error', count(*) FILTER (WHERE tripid IS NULL) FROM fact
  UNION ALL SELECT 'fact:pickup_datetime:not_null', 'error', count(*) FILTER (WHERE pickup_datetime IS NULL) FROM fact
  UNION ALL SELECT 'fact:dropoff_datetime:not_null', 'error', count(*) FILTER (WHERE dropoff_datetime IS NULL) FROM fact
  UNION ALL SELECT 'fact:pickup_locationid:not_null', 'error', count(*) FILTER (WHERE pickup_locationid IS NULL) FROM fact
  UNION ALL SELECT 'fact:dropoff_locationid:not_null', 'error', count(*) FILTER (WHERE dropoff_locationid IS NULL) FROM fact
  UNION ALL SELECT 'fact:tripid:unique', 'warn',
    (SELECT count(*) FROM (SELECT tripid FROM fact WHERE tripid IS NOT NULL GROUP BY tripid HAVING count(*) > 1))
  UNION ALL SELECT 'fact:pickup_locationid:relationship', 'error',
    count(*) FILTER (WHERE pickup_locationid IS NOT NULL AND pickup_locationid NOT IN (SELECT locationid FROM zone_ids)) FROM fact
  UNION ALL SELECT 'fact:dropoff_locationid:relationship', 'error',
    count(*) FILTER (WHERE dropoff_locationid IS NOT NULL AND dropoff_locationid NOT IN (SELECT locationid FROM zone_ids)) FROM fact)
SELECT check_name, severity, failures, CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status FROM checks
