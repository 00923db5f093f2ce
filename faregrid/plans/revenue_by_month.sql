SELECT CAST(date_trunc('month', pickup_date) AS DATE) AS month, taxi_type,
       count(*) AS trips_count, sum(total_amount) AS total_revenue,
       sum(fare_amount) AS total_fare, sum(tip_amount) AS total_tips
FROM fact GROUP BY 1, 2 ORDER BY month, taxi_type
