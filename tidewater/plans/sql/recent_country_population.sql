SELECT country_code, period_date, scenario, population_estimate, population_low, population_high
FROM stg_population WHERE country_code = 'ET' AND period_date >= DATE '2023-06-01'
