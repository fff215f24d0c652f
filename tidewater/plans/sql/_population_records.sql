SELECT dataset, path, record_no, record,
  f[1] AS country_code, f[2] AS country, f[3] AS projection_start_text, f[4] AS projection_end_text,
  f[5] AS phase, f[6] AS scenario, f[7] AS unit, f[8] AS value_text, f[9] AS low_text, f[10] AS high_text,
  f[11] AS created_text,
  CAST(try_strptime(f[3], '%Y-%m-%d') AS DATE) AS projection_start,
  CAST(try_strptime(f[4], '%Y-%m-%d') AS DATE) AS projection_end,
  TRY_CAST(f[8] AS DOUBLE) AS value, TRY_CAST(f[9] AS DOUBLE) AS low_value, TRY_CAST(f[10] AS DOUBLE) AS high_value,
  timezone('UTC', try_strptime(f[11], '%Y-%m-%d %H:%M:%S')) AS created,
  len(f) > 11
  OR (f[3] IS NOT NULL AND try_strptime(f[3], '%Y-%m-%d') IS NULL)
  OR (f[4] IS NOT NULL AND try_strptime(f[4], '%Y-%m-%d') IS NULL)
  OR (f[8] IS NOT NULL AND TRY_CAST(f[8] AS DOUBLE) IS NULL)
  OR (f[9] IS NOT NULL AND TRY_CAST(f[9] AS DOUBLE) IS NULL)
  OR (f[10] IS NOT NULL AND TRY_CAST(f[10] AS DOUBLE) IS NULL)
  OR (f[11] IS NOT NULL AND try_strptime(f[11], '%Y-%m-%d %H:%M:%S') IS NULL) AS bad
FROM snapshot_records WHERE dataset = 'ipc_population'
