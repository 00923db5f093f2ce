SELECT CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, quantile_cont(rate, 0.5) AS median_revenue_per_hour,
       count(*) AS trips_count
FROM timed GROUP BY 1 ORDER BY 1
