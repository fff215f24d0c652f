SELECT * FROM stg
WHERE pickup_datetime > (SELECT max(pickup_datetime) FROM stg WHERE pickup_datetime < TIMESTAMPTZ '2024-04-01 00:00:00+00')
