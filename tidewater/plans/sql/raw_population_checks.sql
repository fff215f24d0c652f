WITH raw AS (SELECT * FROM population_records WHERE NOT bad),
c AS (
  SELECT 'country:not_null' AS check_name, count(*) FILTER (WHERE country IS NULL) AS failures FROM raw
  UNION ALL SELECT 'projection_start:not_null', count(*) FILTER (WHERE projection_start IS NULL) FROM raw
  UNION ALL SELECT 'phase:not_null', count(*) FILTER (WHERE phase IS NULL) FROM raw
  UNION ALL SELECT 'scenario:not_null', count(*) FILTER (WHERE scenario IS NULL) FROM raw
  UNION ALL SELECT 'scenario:accepted', count(DISTINCT scenario) FILTER (WHERE scenario NOT IN ('CS', 'ML', 'PN')) FROM raw)
SELECT check_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'error' END AS status FROM c
