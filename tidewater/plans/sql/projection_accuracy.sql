WITH estimates AS (
  SELECT country_code, period_date, max(population_estimate) FILTER (scenario = 'CS') AS cs,
         max(population_estimate) FILTER (scenario = 'ML') AS ml
  FROM stg_population GROUP BY country_code, period_date)
SELECT country_code, count(*) AS periods, count(*) FILTER (ml < cs) AS too_low, avg(abs(ml - cs) / cs::DOUBLE * 100) AS mean_error_pct
FROM estimates WHERE cs > 0 AND ml IS NOT NULL GROUP BY country_code
