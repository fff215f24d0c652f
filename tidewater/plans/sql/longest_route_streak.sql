WITH e AS (
  SELECT PULocationID, DOLocationID, event_time,
    CASE WHEN lag(event_time) OVER (PARTITION BY PULocationID, DOLocationID ORDER BY event_time) IS NULL
           OR epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY PULocationID, DOLocationID ORDER BY event_time)) > 300000000
         THEN 1 ELSE 0 END AS new_session
  FROM decoded WHERE event_time IS NOT NULL),
s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY PULocationID, DOLocationID ORDER BY event_time
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM e),
g AS (
  SELECT PULocationID, DOLocationID, count(*) AS trip_count, min(event_time) AS window_start,
         max(event_time) + INTERVAL 5 MINUTE AS window_end
  FROM s GROUP BY PULocationID, DOLocationID, sid)
SELECT * FROM g
ORDER BY trip_count DESC, window_end - window_start DESC, PULocationID COLLATE "C" NULLS FIRST,
         DOLocationID COLLATE "C" NULLS FIRST, window_start
LIMIT 1
