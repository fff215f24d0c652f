SELECT
  upper(regexp_replace(country_code, '^\s+|\s+$', '', 'g')) AS country_code,
  regexp_replace(geographic_unit_name, '^\s+|\s+$', '', 'g') AS area_name,
  regexp_replace(fnid, '^\s+|\s+$', '', 'g') AS area_id,
  projection_start AS period_date,
  CAST(year(projection_start) AS INTEGER) AS period_year,
  CAST(round(value) AS BIGINT) AS ipc_phase,
  upper(regexp_replace(scenario, '^\s+|\s+$', '', 'g')) AS scenario,
  created AS created_at
FROM phase_records
WHERE NOT bad AND country_code IS NOT NULL AND projection_start IS NOT NULL AND value BETWEEN 1 AND 5
  AND scenario IN ('CS', 'ML1', 'ML2', 'ML')
