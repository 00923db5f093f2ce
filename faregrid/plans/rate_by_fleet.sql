SELECT taxi_type, quantile_cont(rate, 0.5) AS median_revenue_per_hour, count(*) AS trips_count
FROM timed GROUP BY 1
