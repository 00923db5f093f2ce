SELECT taxi_type, ratecode, count(*) AS trips_count, sum(total_amount) AS total_revenue,
       quantile_cont(fare_amount, 0.5) AS median_fare
FROM fact GROUP BY 1, 2
