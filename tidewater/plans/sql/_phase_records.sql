SELECT dataset, path, record_no, record,
  f[1] AS country_code, f[2] AS country, f[3] AS geographic_unit_name, f[4] AS fnid,
  CAST(try_strptime(f[5], '%Y-%m-%d') AS DATE) AS projection_start,
  CAST(try_strptime(f[6], '%Y-%m-%d') AS DATE) AS projection_end,
  f[7] AS scenario, TRY_CAST(f[8] AS DOUBLE) AS value,
  timezone('UTC', try_strptime(f[9], '%Y-%m-%d %H:%M:%S')) AS created,
  len(f) > 9
  OR (f[5] IS NOT NULL AND try_strptime(f[5], '%Y-%m-%d') IS NULL)
  OR (f[6] IS NOT NULL AND try_strptime(f[6], '%Y-%m-%d') IS NULL)
  OR (f[8] IS NOT NULL AND TRY_CAST(f[8] AS DOUBLE) IS NULL)
  OR (f[9] IS NOT NULL AND try_strptime(f[9], '%Y-%m-%d %H:%M:%S') IS NULL) AS bad
FROM snapshot_records WHERE dataset = 'ipc_phases'
