SELECT timezone('UTC', date_trunc('month', timezone('UTC', pickup_datetime))) AS revenue_month, pickup_borough,
  count(*) AS total_trips,
  CAST(sum(CAST(total_amount AS DECIMAL(24,9))) AS DOUBLE) AS total_revenue,
  CAST(sum(CAST(tip_pct AS DECIMAL(24,2))) AS DOUBLE) / count(tip_pct) AS avg_tip_pct
FROM fact GROUP BY ALL
