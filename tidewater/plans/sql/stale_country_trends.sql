SELECT country_code, max(period_year) AS latest_year FROM stg_population WHERE scenario = 'CS'
GROUP BY 1 HAVING max(period_year) < 2020
