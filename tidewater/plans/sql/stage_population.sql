SELECT * FROM stg_population
