WITH objs AS (
  SELECT path, modification_time, content, string_split(path, '/') AS parts FROM food_snapshots
  WHERE suffix(path, '.csv') AND len(string_split(path, '/')) >= 4),
latest AS (
  SELECT parts[2] AS dataset, path, content FROM objs
  QUALIFY row_number() OVER (PARTITION BY parts[2], parts[3] ORDER BY modification_time DESC, path COLLATE "C") = 1),
split_lines AS (SELECT dataset, path, string_split(content, chr(10)) AS arr FROM latest),
lines AS (SELECT dataset, path, unnest(range(len(arr))) AS pos, unnest(arr) AS raw_line FROM split_lines),
quoted AS (
  SELECT dataset, path, pos, regexp_replace(raw_line, '\r$', '') AS line,
         length(raw_line) - length(replace(raw_line, '"', '')) AS q
  FROM lines),
starts AS (
  SELECT *, (sum(q) OVER (PARTITION BY path ORDER BY pos ROWS UNBOUNDED PRECEDING) - q) % 2 = 0 AS is_start
  FROM quoted),
numbered AS (
  SELECT *, sum(CASE WHEN is_start THEN 1 ELSE 0 END)
              OVER (PARTITION BY path ORDER BY pos ROWS UNBOUNDED PRECEDING) - 1 AS record_no
  FROM starts),
records AS (
  SELECT dataset, path, record_no, string_agg(line, chr(10) ORDER BY pos) AS record
  FROM numbered GROUP BY dataset, path, record_no),
fields AS (
  SELECT dataset, path, record_no, record,
         list_transform(regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                        lambda f: nullif(CASE WHEN f LIKE '"%"' AND length(f) >= 2
                                         THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS f
  FROM records WHERE record <> '' AND record_no >= 1)
SELECT * FROM fields
