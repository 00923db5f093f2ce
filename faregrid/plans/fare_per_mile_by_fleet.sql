SELECT taxi_type, quantile_cont(fare_amount / trip_distance, 0.5) AS median_revenue_per_mile, count(*) AS trips_count
FROM fact WHERE trip_distance >= 0.1 GROUP BY 1
