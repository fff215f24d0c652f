SELECT country_code, country_name, sub_region, period_year, max(period_date) AS latest_period_date
FROM fct_population WHERE scenario = 'CS' GROUP BY ALL
