SELECT country_code, country, projection_start, projection_end, phase, scenario, unit, value, low_value,
       high_value, created
FROM population_records WHERE NOT bad
