SELECT country_code, period_date, scenario, population_estimate AS pop_phase3plus
FROM stg_population WHERE population_estimate < 0
