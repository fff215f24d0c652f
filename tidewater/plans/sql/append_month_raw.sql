SELECT * FROM yellow_trips
