SELECT timezone('UTC', date_trunc('hour', timezone('UTC', event_time))) AS window_start,
       timezone('UTC', date_trunc('hour', timezone('UTC', event_time))) + INTERVAL 1 HOUR AS window_end,
       PULocationID, count(*) AS trips
FROM decoded WHERE event_time IS NOT NULL GROUP BY ALL
