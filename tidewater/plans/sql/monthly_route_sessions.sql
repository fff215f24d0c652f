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
g AS (SELECT PULocationID, DOLocationID, sid, min(event_time) AS window_start, count(*) AS trip_count
      FROM s GROUP BY ALL)
SELECT PULocationID, DOLocationID, CAST(date_trunc('month', timezone('UTC', window_start)) AS DATE) AS session_month,
       count(*) AS sessions, sum(trip_count) AS trips, max(trip_count) AS longest_session_trips
FROM g GROUP BY ALL
