WITH o AS (
  SELECT path, modification_time, string_split(path, '/') AS parts FROM food_snapshots
  WHERE suffix(path, '.csv') AND len(string_split(path, '/')) >= 4)
SELECT parts[2] AS dataset, parts[3] AS country_code, path, modification_time
FROM o
QUALIFY row_number() OVER (PARTITION BY parts[2], parts[3] ORDER BY modification_time DESC, path COLLATE "C") = 1
