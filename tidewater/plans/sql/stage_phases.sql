SELECT * FROM stg_phases
