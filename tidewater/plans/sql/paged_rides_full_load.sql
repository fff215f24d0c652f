SELECT * FROM ride_records
