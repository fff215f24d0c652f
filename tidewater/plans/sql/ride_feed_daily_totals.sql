SELECT CAST(timezone('UTC', trip_pickup_date_time) AS DATE) AS pickup_date, count(*) AS rides,
       CAST(sum(CAST(total_amt AS DECIMAL(24,9))) AS DOUBLE) AS total_amt_sum,
       count(*) FILTER (WHERE lower(trim(payment_type)) = 'credit') AS card_rides
FROM ride_records GROUP BY 1
