SELECT
  upper(regexp_replace(country_code, '^\s+|\s+$', '', 'g')) AS country_code,
  upper(regexp_replace(country, '^\s+|\s+$', '', 'g')) AS country_name_raw,
  projection_start AS period_date,
  CAST(year(projection_start) AS INTEGER) AS period_year,
  CAST(month(projection_start) AS INTEGER) AS period_month,
  regexp_replace(phase, '^\s+|\s+$', '', 'g') AS phase_label,
  upper(regexp_replace(scenario, '^\s+|\s+$', '', 'g')) AS scenario,
  CAST(round(value) AS BIGINT) AS population_estimate,
  CAST(round(low_value) AS BIGINT) AS population_low,
  CAST(round(high_value) AS BIGINT) AS population_high,
  created AS created_at
FROM population_records
WHERE NOT bad AND country_code IS NOT NULL AND projection_start IS NOT NULL AND value IS NOT NULL
  AND scenario IN ('CS', 'ML', 'PN')
