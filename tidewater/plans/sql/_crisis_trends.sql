WITH cs AS (SELECT * FROM fct_population WHERE scenario = 'CS'),
latest AS (SELECT country_code, period_year, max(period_date) AS latest_period_date FROM cs GROUP BY ALL)
SELECT cs.country_code, cs.country_name, cs.sub_region, cs.period_year, l.latest_period_date,
       cs.pop_phase3plus, cs.pop_phase3plus_low, cs.pop_phase3plus_high
FROM cs JOIN latest l ON cs.country_code = l.country_code AND cs.period_year = l.period_year
                      AND cs.period_date = l.latest_period_date
