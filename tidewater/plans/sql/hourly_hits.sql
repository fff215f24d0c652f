SELECT timezone('UTC', date_trunc('hour', timezone('UTC', event_timestamp))) AS event_hour, test_data,
       count(*) AS num_hits
FROM processed_events GROUP BY ALL
