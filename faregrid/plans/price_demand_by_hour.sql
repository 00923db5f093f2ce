SELECT CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS pickup_count,
       quantile_cont(fare_amount / trip_distance, 0.5) AS median_price_per_mile
FROM fact WHERE trip_distance >= 0.1 GROUP BY 1 ORDER BY 1
