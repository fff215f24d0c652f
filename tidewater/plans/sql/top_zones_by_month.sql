WITH mart AS (
  SELECT timezone('UTC', date_trunc('month', timezone('UTC', pickup_datetime))) AS revenue_month,
         pickup_locationid, pickup_borough, pickup_zone, count(*) AS total_trips,
         CAST(sum(CAST(total_amount AS DECIMAL(24,9))) AS DOUBLE) AS total_revenue
  FROM fact GROUP BY ALL)
SELECT revenue_month,
       CAST(row_number() OVER (PARTITION BY revenue_month ORDER BY total_revenue DESC NULLS LAST, pickup_locationid) AS INTEGER) AS rank_no,
       pickup_locationid, pickup_borough, pickup_zone, total_trips, total_revenue
FROM mart QUALIFY rank_no <= 5
