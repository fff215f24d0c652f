SELECT country_code, period_date, scenario, ipc_phase, count(DISTINCT area_id) AS areas, count(*) AS rows
FROM stg_phases GROUP BY ALL
