SELECT CAST(pickup_date - CAST(dayofweek(pickup_date) AS INTEGER) AS DATE) AS week, taxi_type,
       count(*) AS trips_count, sum(total_amount) AS total_revenue,
       sum(fare_amount) AS total_fare, sum(tip_amount) AS total_tips
FROM fact GROUP BY 1, 2 ORDER BY week, taxi_type
