WITH kept AS (
  SELECT country_code, period_date, period_year, phase_label, population_estimate FROM stg_population
  WHERE scenario = 'CS' AND country_code IN ('ET', 'KE', 'MG', 'SD', 'SO', 'SS')
    AND period_date BETWEEN DATE '2019-01-01' AND DATE '2022-12-31')
SELECT 'snapshot' AS tile, country_code, period_date, phase_label, sum(population_estimate)::BIGINT AS pop_phase3plus
FROM kept k WHERE period_date = (SELECT max(period_date) FROM kept l WHERE l.country_code = k.country_code)
GROUP BY country_code, period_date, phase_label
UNION ALL
SELECT 'trend', country_code, period_date, NULL, sum(population_estimate)::BIGINT
FROM kept k
WHERE period_date = (SELECT max(period_date) FROM kept l WHERE l.country_code = k.country_code AND l.period_year = k.period_year)
GROUP BY country_code, period_date
