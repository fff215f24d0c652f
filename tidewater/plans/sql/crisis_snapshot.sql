WITH cs AS (SELECT * FROM stg_population WHERE scenario = 'CS'),
latest AS (SELECT country_code, max(period_date) AS d FROM cs GROUP BY 1)
SELECT cs.country_code, cs.period_date, cs.phase_label, CAST(sum(cs.population_estimate) AS BIGINT) AS pop_phase3plus
FROM cs JOIN latest l ON cs.country_code = l.country_code AND cs.period_date = l.d
GROUP BY ALL
