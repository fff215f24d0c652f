WITH cs AS (SELECT * FROM stg_population WHERE scenario = 'CS' AND period_date >= DATE '2017-01-01'),
latest AS (SELECT country_code, period_year, max(period_date) AS d FROM cs GROUP BY ALL)
SELECT cs.country_code, cs.period_year, CAST(sum(cs.population_estimate) AS BIGINT) AS pop_phase3plus
FROM cs JOIN latest l ON cs.country_code = l.country_code AND cs.period_year = l.period_year AND cs.period_date = l.d
GROUP BY ALL
