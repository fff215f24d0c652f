SELECT * FROM fct_population
