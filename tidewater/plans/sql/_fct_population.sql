WITH countries AS (
  SELECT * FROM (VALUES ('ET', 'Ethiopia', 'East Africa'), ('MG', 'Madagascar', 'East Africa'),
    ('KE', 'Kenya', 'East Africa'), ('SO', 'Somalia', 'East Africa'), ('SD', 'Sudan', 'East Africa'),
    ('SS', 'South Sudan', 'East Africa'), ('ML', 'Mali', 'West Africa'), ('BF', 'Burkina Faso', 'West Africa'),
    ('NE', 'Niger', 'West Africa'), ('TD', 'Chad', 'Central Africa'), ('MZ', 'Mozambique', 'Southern Africa'),
    ('MW', 'Malawi', 'Southern Africa')) AS t(country_code, country_name, sub_region))
SELECT
  md5(concat_ws('-', coalesce(s.country_code, '_tw_null_'), coalesce(CAST(s.period_date AS VARCHAR), '_tw_null_'),
                coalesce(s.scenario, '_tw_null_'))) AS record_id,
  s.country_code, coalesce(c.country_name, s.country_name_raw) AS country_name, c.sub_region,
  s.period_date, s.period_year, s.period_month, s.phase_label, s.scenario,
  s.population_estimate AS pop_phase3plus, s.population_low AS pop_phase3plus_low,
  s.population_high AS pop_phase3plus_high, s.created_at
FROM stg_population s LEFT JOIN countries c USING (country_code)
